"""Shards along a Hilbert curve. All rows are made up."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedpulse.llm import sharding

SCHEMA = "doc_id long, lang string, source string, size long, shard string, cell string, row string, part string"


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_and_steps_to_a_neighbour(spark, dimensions, bits):
    cells = list(itertools.product(range(1 << bits), repeat=dimensions))
    axes = [f"a{i}" for i in range(dimensions)]
    index = sharding.hilbert_index([F.col(a) for a in axes], bits)
    visited = sorted((r["at"], tuple(r[a] for a in axes)) for r in spark.createDataFrame(cells, axes).withColumn("at", index).collect())
    assert [at for at, _ in visited] == list(range(len(cells)))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in zip(visited, visited[1:]))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    made = [(i, pick.choice(["en", "en", "en", "de", None]), pick.choice([None, "hot", "hot"] + [f"s{n}" for n in range(30)]), pick.choice([None, pick.randrange(10**6)])) for i in range(3000)]
    return [(*r, "s", "c", "r", "p") for r in made + made[:1] * 1500]


def test_shards_are_even_and_slots_have_no_gap(spark, rows):
    placed = sharding.shards(spark.createDataFrame(rows, SCHEMA).repartition(7), ["lang", "source", "size"], 24)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(24)) and {len(s) for s in slots.values()} <= {187, 188}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    kept = [c for c in placed.columns if c not in ("shard", "slot")]
    assert sorted(map(tuple, placed.select(kept).collect()), key=repr) == sorted([(*r[:4], *r[5:]) for r in rows], key=repr)


def test_a_filter_on_any_column_skips_most_files(spark, rows, scratch_dir):
    df = spark.createDataFrame([r for r in rows[:3000] if None not in r], SCHEMA)
    sharding.write_shards(df.drop("shard"), ["lang", "source", "size"], 32, f"{scratch_dir}/shards")
    stored = spark.read.parquet(f"{scratch_dir}/shards")
    assert stored.count() == df.count() and len(stored.inputFiles()) == 32
    for wanted in ("lang = 'de'", "source = 's5'", "size < 60000"):
        assert stored.where(wanted).select("shard").distinct().count() <= 20


def test_few_rows_and_none(spark, rows):
    few = sharding.shards(spark.createDataFrame(rows[:5], SCHEMA), ["lang", "size"], 24)
    assert sorted(r["slot"] for r in few.collect()) == [0] * 5
    assert sharding.shards(spark.createDataFrame([], SCHEMA), ["lang", "size"], 24).count() == 0
