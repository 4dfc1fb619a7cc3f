"""Hash keys for trips, which have no natural key.

Each pipeline derives its own key and they are deliberately different:

* ``row_fingerprint``: MD5 of the values run together with no separator,
  NULL as ''. Used by the monthly merge to recognise rows already loaded.
  Without a separator, zones (1, 23) and (12, 3) collide; that is kept because
  the stored fingerprints must stay comparable across loads.
* ``surrogate_key``: MD5 of the values joined by a separator, NULL rendered as a
  chosen text. With '|' and '' it is the generic pipe key; with '-' and the
  sentinel below it is the star schema's ``trip_id``.
* ``skip_null_key``: MD5 of ``concat_ws``, which leaves NULL values out; the
  windowed load's ``trip_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside the star schema's trip key.
SURROGATE_NULL_TEXT = "_dbt_utils_surrogate_key_null_"


def _text(col: Column) -> Column:
    return col.cast("string")


def row_fingerprint(parts: Sequence[Column]) -> Column:
    """MD5 over the parts' text concatenated with no separator; NULL adds ''."""
    return F.md5(F.concat(*[F.coalesce(_text(p), F.lit("")) for p in parts]))


def surrogate_key(parts: Sequence[Column], sep: str = "|", null_text: str = "") -> Column:
    """MD5 over the parts' text joined by ``sep``; a NULL part is ``null_text``."""
    return F.md5(F.concat_ws(sep, *[F.coalesce(_text(p), F.lit(null_text)) for p in parts]))


def skip_null_key(parts: Sequence[Column], sep: str = "||") -> Column:
    """MD5 over the non-NULL parts joined by ``sep``."""
    return F.md5(F.concat_ws(sep, *[_text(p) for p in parts]))
