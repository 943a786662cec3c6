"""Text repair expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character outside Latin-1 (above U+00FF).
_BEYOND_LATIN1 = r"[^\x00-\xFF]"


def repair_encoding(c: Column | str) -> Column:
    """Undo UTF-8 text that was misread as Latin-1 (``KÃ¶ln`` becomes ``Köln``).

    When every character is at most U+00FF the characters are taken as Latin-1
    bytes; if those bytes are valid UTF-8 the decoded text is returned. A value
    with a character above U+00FF, or whose bytes are not valid UTF-8, is
    returned unchanged, as are null and empty text. ``encode`` would throw on a
    character beyond Latin-1, hence the guard in front of it.
    """
    c = F.col(c) if isinstance(c, str) else c
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(~c.rlike(_BEYOND_LATIN1), decoded), c)
