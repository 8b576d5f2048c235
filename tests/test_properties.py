"""Properties: results independent of partitioning, and the number parser against an independent rule."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.functions.parsing import lenient_double, lenient_int


_PLAIN = re.compile(r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\Z")


def _expected(text):
    """The parsing rule written independently in Python: (double, int)."""
    if text is None:
        return None, None
    if re.fullmatch(r" *NaN *", text):
        return float("nan"), None
    if not _PLAIN.match(text):
        return None, None
    value = float(text.strip(" "))
    as_int = int(value) if math.isfinite(value) and -(2**31) <= int(value) < 2**31 else None
    return value, as_int


_number_texts = st.one_of(
    st.from_regex(r"\A *[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9])? *\Z", fullmatch=True),
    st.sampled_from(["n/a", "NaN", " NaN ", "nan", "yes", "1,234.50", "", "  ", "3\t", "Infinity", "1d", ".", "+", "-.5", "5."]),
    st.text(alphabet="0123456789.,eE+- na", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), _number_texts), min_size=1, max_size=40))
def test_number_parser_matches_independent_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(lenient_double("t").alias("d"), lenient_int("t").alias("i")).collect()
    for text, row in zip(texts, rows):
        want_d, want_i = _expected(text)
        if want_d is not None and math.isnan(want_d):
            assert row.d is not None and math.isnan(row.d), text
        else:
            assert row.d == want_d, text
        assert row.i == want_i, text
