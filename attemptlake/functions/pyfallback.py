"""Arrow-batched Python fallback for the few passback texts the JVM cannot decide.

The UDF receives null for every row that the JVM-side path already handles,
so the Python work is proportional to the unusual rows only. The module uses
the standard library and Arrow alone and is pickled by value, so executors do
not need the package installed.
"""

from __future__ import annotations

import ast
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PASSBACK_KEYS = ("oauth_consumer_key", "lis_result_sourcedid", "lis_outcome_service_url")

PASSBACK_RESULT = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("oauth_consumer_key", T.StringType()),
        T.StructField("lis_result_sourcedid", T.StringType()),
        T.StructField("lis_outcome_service_url", T.StringType()),
    ]
)

_ARROW_RESULT = pa.struct([(name, pa.string()) for name in PASSBACK_RESULT.names])


def _passback(text):
    """(reason, three fields) for a passback text, by ``ast.literal_eval``."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return ("passback_unparsable", None, None, None)
    except Exception:
        # The literal is well formed but cannot be built, e.g. an unhashable key.
        return ("passback_not_dict", None, None, None)
    if not isinstance(value, dict):
        return ("passback_not_dict", None, None, None)
    fields = [value.get(k) for k in _PASSBACK_KEYS]
    if any(v is not None and not isinstance(v, str) for v in fields):
        return ("passback_field_type", None, None, None)
    return (None, *[v if v is None else _storable(v) for v in fields])


def _storable(text):
    """``text`` with a question mark for each half of a surrogate pair.

    Escapes such as ``\\ud800`` give characters that exist in Python only: UTF-8, and
    so a column, cannot hold them. The JSON parser writes the same mark for them."""
    return text.encode("utf-8", "replace").decode("utf-8")


@F.arrow_udf(PASSBACK_RESULT)
def parse_passback_literal(texts: pa.Array) -> pa.Array:
    if texts.null_count == len(texts):
        return pa.nulls(len(texts), _ARROW_RESULT)
    rows = [_passback(t) for t in texts.to_pylist()]
    return pa.array([r and dict(zip(PASSBACK_RESULT.names, r)) for r in rows], _ARROW_RESULT)
