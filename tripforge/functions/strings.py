"""String expressions over object keys and file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder prefix of the extracts in the source bucket.
SOURCE_PREFIX = "usage-stats/"

# Download location of the extracts; names are appended without escaping.
DEFAULT_BASE_URL = "https://downloads.example.org/usage-stats/"

# Marker that follows the sequence number in an extract name.
EXTRACT_MARKER = "JourneyDataExtract"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(key: Column | str, prefix: str = SOURCE_PREFIX) -> Column:
    """Remove every occurrence of the folder prefix, then every space (U+0020)."""
    return F.replace(F.replace(_col(key), F.lit(prefix), F.lit("")), F.lit(" "), F.lit(""))


def base_name(key: Column | str) -> Column:
    """Text after the last `/`; empty for a key that ends in `/`."""
    return F.substring_index(_col(key), "/", -1)


def last_suffix(key: Column | str) -> Column:
    """From the last dot of the base name to its end, unless that dot starts it.

    `archive.csv.zip` gives `.zip`, `.hidden` and `README` give the empty string.
    """
    return F.regexp_extract(base_name(key), r"^.+(\.[^.]*)$", 1)


def build_url(name: Column | str, base: str = DEFAULT_BASE_URL) -> Column:
    """Base URL immediately followed by the name, no escaping."""
    return F.concat(F.lit(base), _col(name))


def sequence_number(name: Column | str, marker: str = EXTRACT_MARKER) -> Column:
    """Leading number of an extract name when the marker follows it directly.

    Numbers with a leading zero or a letter suffix give NULL, and so does a
    number too large for 32 bits.
    """
    digits = F.regexp_extract(_col(name), r"^([1-9][0-9]*)" + re.escape(marker), 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def glob_to_regex(pattern: str) -> str:
    """Whole-text regex for a sync-style glob: `*` crosses `/`, `?` is one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + "$"
