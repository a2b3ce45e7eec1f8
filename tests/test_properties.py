"""Properties: the two passback paths agree; results do not depend on partitioning."""

import ast
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attemptlake.functions.passback import is_flat_dict, with_passback
from attemptlake.operators import dashboard as D
from attemptlake.operators import validate as V
from attemptlake.schema import PASSBACK_KEYS
from attemptlake.sources.feed import read_feed

# Made-up passback dicts: plain strings (no quotes or backslashes), None values,
# the three read keys among others, optional u-prefixes and a trailing comma.
text = st.text(alphabet=st.characters(blacklist_characters="'\"\\", min_codepoint=32, max_codepoint=0x44F), max_size=12)
key = st.one_of(st.sampled_from(PASSBACK_KEYS), text)
value = st.one_of(st.none(), text)


def render(pairs, prefix, quote, trailing):
    def lit(v):
        return "None" if v is None else f"{prefix}{quote}{v}{quote}"
    body = ", ".join(f"{lit(k)}: {lit(v)}" for k, v in pairs)
    return "{" + body + ("," if trailing and pairs else "") + "}"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(key, value), max_size=6), st.sampled_from(["", "u"]),
       st.sampled_from(["'", '"']), st.booleans())
def test_flat_path_equals_literal_eval(spark, pairs, prefix, quote, trailing):
    s = render(pairs, prefix, quote, trailing)
    parsed = ast.literal_eval(s)
    want = tuple(parsed.get(k) for k in PASSBACK_KEYS)
    df = spark.createDataFrame([(s,)], "t string")
    out = with_passback(df, "t", F.lit(True), "p").select(is_flat_dict(F.col("t")).alias("flat"), "p.*").first()
    assert out.flat
    assert out.reason is None
    assert tuple(out[k] for k in PASSBACK_KEYS) == want


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    feed = read_feed(spark, f"{data_dir}/odd/attempt_feed.parquet")
    ref = None
    for n in (1, 3, 7):
        valid = V.validate_attempts(feed.repartition(n))
        table = valid.withColumn("dt", F.to_date("created_at"))
        got = (sorted(map(tuple, valid.collect())), sorted(map(tuple, D.dau_vs_attempts(table).collect())))
        if ref is None:
            ref = got
        assert got == ref
    assert ref[1] and all(isinstance(r[0], dt.date) for r in ref[1])
