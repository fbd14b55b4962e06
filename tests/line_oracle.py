"""A plain-Python reading of an access-log line, used to check the Spark parser.

It follows the same written rules independently: the whole-line pattern with
Java's notion of "any character but a line break", the RFC 2396 character
classes that ``java.net.URI`` accepts, and UTF-8 percent-decoding.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote

_ANY = r"[^\n\r\u0085\u2028\u2029]"
LINE = re.compile(
    rf"{_ANY}*: (\d{{2}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}) uri\[({_ANY}*?)\]{_ANY}*",
    re.ASCII,
)

_ALNUM = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
_UNRESERVED = _ALNUM | set("-_.!~*'()")
_RESERVED = set(";/?:@&=+$,[]")
_PCHAR = _UNRESERVED | set(":@&=+$,")
_PATH = _PCHAR | set(";/")
_URIC = _RESERVED | _UNRESERVED
_REG_NAME = _UNRESERVED | set("$,;:@&=+")
_HEX = set("0123456789abcdefABCDEF")


def _other(ch: str) -> bool:
    import unicodedata

    o = ord(ch)
    if o <= 128:
        return False
    if o < 0x10000 and 0xD800 <= o <= 0xDFFF:
        return True
    cat = unicodedata.category(ch)
    is_space = cat in ("Zs", "Zl", "Zp")
    is_control = o <= 0x1F or 0x7F <= o <= 0x9F
    return not is_space and not is_control


def _legal(text: str, allowed: set) -> bool:
    i = 0
    while i < len(text):
        ch = text[i]
        if ch in allowed:
            i += 1
        elif ch == "%":
            if i + 2 < len(text) + 0 and text[i + 1] in _HEX and text[i + 2] in _HEX:
                i += 3
            else:
                return False
        elif _other(ch):
            i += 1
        else:
            return False
    return True


def raw_path(uri: str) -> str | None:
    """Still-encoded path of ``http://h<uri>``, or None when the URI is illegal."""
    frag_at = uri.find("#")
    rest, frag = (uri, None) if frag_at < 0 else (uri[:frag_at], uri[frag_at + 1 :])
    q_at = rest.find("?")
    rest, query = (rest, None) if q_at < 0 else (rest[:q_at], rest[q_at + 1 :])
    slash = rest.find("/")
    authority, path = ("h" + rest, "") if slash < 0 else ("h" + rest[:slash], rest[slash:])
    if frag is not None and not _legal(frag, _URIC):
        return None
    if query is not None and not _legal(query, _URIC):
        return None
    if not _legal(path, _PATH):
        return None
    if not _legal(authority, _REG_NAME):
        return None
    return path


def parse_line(line: str | None, offset_hours: int = 8):
    """(epoch seconds or None, path, status) for one decoded line."""
    if line is None:
        return None, "", "no_match"
    m = LINE.fullmatch(line)
    if not m:
        return None, "", "no_match"
    stamp, uri = m.group(1), m.group(2)
    try:
        local = dt.datetime.strptime("20" + stamp, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None, "", "bad_time"
    epoch = int((local - dt.datetime(1970, 1, 1)).total_seconds()) - offset_hours * 3600
    raw = raw_path(uri)
    if raw is None:
        return epoch, "", "bad_uri"
    path = unquote(raw, encoding="utf-8", errors="replace")
    if path.startswith("//"):
        path = path[2:]
    return epoch, path, "ok"
