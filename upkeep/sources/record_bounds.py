"""Record boundary detection for files that are not line-delimited.

Both functions consume a file's text in chunks and buffer one record at a time. Unlike Spark's
multiline readers, they recover from malformed input, so a corrupt record does not affect others.
"""

import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSV as in RFC 4180, except that a quote inside an unquoted field is a literal character. The
# patterns behave the same in Python and Spark.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,]*+)'
WELL_QUOTED_PATTERN = rf"(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}"
UNCLOSED_QUOTE_PATTERN = rf"(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}"

# Stop looking for a closing quote after this many characters.
_MAX_RECORD_LENGTH = 64 << 20

_LINE = re.compile(r"[^\r\n]*+(?:\r\n?|\n)")
_QUOTED_TEXT = re.compile(rf'(?<![^,]){_UNCLOSED_FIELD_PATTERN}"?')

# Matches a JSON string or any other token. The closing quote is captured separately because it may
# be missing in malformed input.
_JSON_TOKEN = re.compile(r'("(?:[^"\\\n]++|\\.)*+)("?)|[\[\]{},:]|[^"\[\]{},:]++')
_OBJECT_START = re.compile(r'\{\s*"\w')


def csv_records(pieces: Iterable[str], columns: int) -> Iterator[str]:
    """Yield records from CSV text split on line feeds. CR, LF and CRLF all end a line.

    A quoted field spans lines only if it is properly closed and the resulting record has exactly
    ``columns`` fields. Otherwise the first line is yielded on its own and the rest are reparsed.
    """
    lines = (line for piece in pieces for line in _LINE.findall(f"{piece}\n"))
    pushback = deque()
    has_unclosed_quote = re.compile(UNCLOSED_QUOTE_PATTERN).fullmatch
    is_well_quoted = re.compile(WELL_QUOTED_PATTERN).fullmatch

    def read_line() -> str | None:
        return pushback.popleft() if pushback else next(lines, None)

    def count_delimiters(text: str) -> int:
        return _QUOTED_TEXT.sub("", text).count(",")

    while record := read_line():
        if '"' in record and has_unclosed_quote(record):
            lookahead = []
            last_line = record
            field_count = 1 + count_delimiters(record)
            size = 0
            while (
                has_unclosed_quote(last_line)
                and field_count <= columns
                and size < _MAX_RECORD_LENGTH
            ):
                if not (line := read_line()):
                    break
                lookahead.append(line)
                last_line = f'"{line}'
                field_count = field_count + count_delimiters(last_line)
                size = size + len(line)
            if field_count == columns and is_well_quoted(last_line.rstrip("\r\n")):
                record += "".join(lookahead)
            else:
                pushback.extendleft(reversed(lookahead))
        yield record.rstrip("\r\n")


def json_elements(pieces: Iterable[str]) -> Iterator[str]:
    """Yield the text of each element of a JSON array split on opening braces. Some may be empty.

    An object starting at an invalid position terminates the preceding malformed element. Content
    after the array and the remainder of a truncated array are also yielded as elements.
    """
    buffer = []
    bracket_stack = []
    in_string = False
    prev_token = ""

    def flush_element() -> str:
        text = "".join(buffer).strip(" \t\r\n,")
        buffer.clear()
        bracket_stack.clear()
        return text

    for index, piece in enumerate(pieces):
        text = "{" * (index > 0) + piece
        if (
            _OBJECT_START.match(text)
            if in_string
            else bracket_stack[-1:] == ["{"] and prev_token != ":"
        ):
            yield flush_element()
            in_string = False
        quote_prefix = '"' * in_string
        for match in _JSON_TOKEN.finditer(quote_prefix + text):
            token = match[0].removeprefix(quote_prefix)
            quote_prefix = ""
            in_string = bool(match[1]) and not match[2]
            prev_token = token.strip() or prev_token
            symbol = "" if match[1] else token
            if not bracket_stack and symbol in ("[", ",", "]", "{"):
                yield flush_element()
                if symbol != "{":
                    continue
            buffer.append(token)
            if symbol in ("{", "["):
                bracket_stack.append(symbol)
            elif (
                symbol in ("}", "]")
                and (opening_bracket := "{["[symbol == "]"]) in bracket_stack
            ):
                while bracket_stack.pop() != opening_bracket:
                    continue
                if not bracket_stack:
                    yield flush_element()
    yield flush_element()
