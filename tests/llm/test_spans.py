"""Overlaps of personal data found in a text, against comparing all pairs."""

import random

from tripforge.llm.personal_data import Span, Taken, beside


def _spans(draw, n):
    return [Span("phone", start, start + draw.randint(1, 9)) for start in (draw.randrange(200) for _ in range(n))]


def test_spans_beside_others_match_all_pairs():
    draw = random.Random(3)
    for n in (0, 1, 5, 30):
        for _ in range(50):
            spans, others = _spans(draw, 40), _spans(draw, n)
            assert beside(spans, others) == [s for s in spans if not any(s.start < o.end and o.start < s.end for o in others)]


def test_spans_are_taken_one_by_one():
    draw, taken, chosen = random.Random(4), Taken([]), []
    for span in _spans(draw, 500):
        free = not any(span.start < c.end and c.start < span.end for c in chosen)
        assert taken.overlaps(span) != free
        if free:
            taken.add(span)
            chosen.append(span)
