"""Character classes that give Java regular expressions the meaning of Python's ``re`` on str.

Spark evaluates ``rlike`` and ``regexp_replace`` with java.util.regex, where ``\\w``,
``\\d`` and ``\\s`` are ASCII-only and ``\\s`` misses the no-break space. The cleaning
rules are defined with Unicode meanings, so every pattern in the library is built
from these classes instead of the short escapes.
"""

from __future__ import annotations

# Python's \w on str: a Unicode letter, a Unicode number (so '²' counts) or '_'.
# Combining marks are not word characters.
WORD = r"\p{L}\p{N}_"

# Python's \s on str and the characters str.strip() removes: ASCII tab to CR,
# the information separators U+001C..U+001F, NEL and every Unicode space separator
# (no-break space, line and paragraph separators included).
SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Python's \d on str: any Unicode decimal digit.
DIGIT = r"\p{Nd}"

# Python's \b where the pattern starts or ends with a word character.
WORD_START = rf"(?<![{WORD}])"
WORD_END = rf"(?![{WORD}])"

# End of input. Java's '$' also matches before a trailing line terminator.
END = r"\z"
