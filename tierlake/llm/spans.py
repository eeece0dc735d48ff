"""Replacing spans of a text, given by code points, with SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: str, spans: str, by: str = "") -> Column:
    """``text`` with each of its ``spans`` (structs with ``start`` and ``end``) replaced; overlapping ones as one."""
    filler = "'" + by.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(f"""aggregate(
        array_sort(transform({spans}, s -> named_struct('start', s.start, 'end', s.end))),
        named_struct('upto', 0L, 'text', ''),
        (done, s) -> named_struct('upto', greatest(done.upto, s.end), 'text', concat(done.text,
            if(done.upto > 0 AND s.start < done.upto, '', concat(
                substring({text}, int(done.upto) + 1, int(s.start - done.upto)), {filler})))),
        done -> concat(done.text, substring({text}, int(done.upto) + 1)))""")
