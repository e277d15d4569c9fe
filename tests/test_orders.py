"""The streaming pick (minimum of a ranking struct) equals the batch pick (window order)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from unirecord.functions.text import descending_text_key

K = "ipp_canonique"


def test_descending_text_key_orders_like_descending_bytes(spark):
    rnd = random.Random(5)
    alphabet = ["a", "b", "A", "é", "É", " ", "1", "z", "€", "ß"]
    values = list({"".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 5))) for _ in range(300)})
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.v for r in df.orderBy(descending_text_key(F.col("v"))).collect()]
    assert got == sorted(values, key=lambda s: s.encode("utf-8"), reverse=True)
