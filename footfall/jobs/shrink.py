"""Copy stored rollups with lower-precision sketches to cut storage costs for historical data.

Downsampling a sketch gives the same result as building the smaller sketch from the same visitors,
so the raw log is not needed. Precision cannot be increased this way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union, lit

from footfall.functions.labels import Grain
from footfall.functions.sketches import COMPACT_LG_K, visitor_sketch
from footfall.jobs.rollup import build_temp_rollups
from footfall.sinks.rollups import RollupStore
from footfall.sinks.scratch import scratch_folder
from footfall.sources.dataset import Dataset


def shrink_rollups(store: RollupStore, output: str, lg_k: int) -> RollupStore:
    """Copy `store` to a new store at `output`, downsampling sketches to 2 ** `lg_k` registers."""
    target_store = RollupStore(store.spark, output, lg_k, store.labelling)
    if lg_k > store.lg_k:
        raise ValueError(
            f"sketches cannot grow from lg_k {store.lg_k} to {lg_k}; roll up again"
        )
    if target_store.grains():
        raise ValueError(f"there are rollups at {output} already")
    # The union of sketches with different precisions takes the lower precision.
    empty_sketch = store.spark.range(0).agg(visitor_sketch("id", lg_k)).first()[0]
    downsampled = hll_union("hll", lit(empty_sketch), allowDifferentLgConfigK=True)
    for grain in store.grains():
        target_store.overwrite(grain, store.read(grain).withColumn("hll", downsampled))
    return target_store


def rollup_shrink_sketches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three rollups after downsampling their stored sketches to 32 registers."""
    store = build_temp_rollups(Dataset(spark, sf_dir), *Grain)
    return (
        shrink_rollups(store, scratch_folder(spark), COMPACT_LG_K)
        .read_all()
        .drop("hll")
    )
