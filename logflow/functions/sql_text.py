"""Statement fingerprints: SQL text reduced to its shape, with literals replaced by ``?``.

Steps, in order: remove ``/* */`` comments; lower-case; replace each quoted
string (``''`` escapes; an unclosed quote runs to the end) by ``?``; replace
each numeric literal that is not part of an identifier by ``?``; replace a
parenthesised list of only ``?`` items by ``(?+)``; collapse runs of white
space to one space; trim; drop one trailing ``;``; trim again.  All regexes are literals
applied by JVM built-ins.

Java's regex engine recurses once per repetition of a group, so a statement
with an IN-list of thousands of ids would overflow the task's stack with a
plain ``(?:a|b)*``.  The patterns below repeat character classes, and their
group repetitions are possessive and run once per list item or escaped quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_COMMENT = r"(?s)/\*.*?\*/"
QUOTED = r"'[^']*+(?:''[^']*+)*+(?:'|\z)"
NUMBER = r"(?<![\w$.])(?:0x[0-9a-f]+|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?)(?![\w$])"
PLACEHOLDER_LIST = r"\(\s*+\?(?:\s*+,\s*+\?)*+\s*+\)"
WHITESPACE = r"\s+"
TRAILING_SEMICOLON = r";\z"


def fingerprint(sql) -> Column:
    s = F.col(sql) if isinstance(sql, str) else sql
    s = F.regexp_replace(s, F.lit(BLOCK_COMMENT), F.lit(""))
    s = F.lower(s)
    s = F.regexp_replace(s, F.lit(QUOTED), F.lit("?"))
    s = F.regexp_replace(s, F.lit(NUMBER), F.lit("?"))
    s = F.regexp_replace(s, F.lit(PLACEHOLDER_LIST), F.lit("(?+)"))
    s = F.regexp_replace(s, F.lit(WHITESPACE), F.lit(" "))
    s = F.trim(s)
    return F.trim(F.regexp_replace(s, F.lit(TRAILING_SEMICOLON), F.lit("")))
