import random

import numpy as np

from signalyard.llm.linking import (
    binomial_pmf,
    binomial_threshold,
    connected_components,
)
from signalyard.llm.tasks import prepare_workers
from signalyard.session import overridden
from signalyard.workspace import spill
from tests.support import assert_rows_equal, make_df


def test_chain_and_star_across_partitions_converge_in_few_iterations(spark):
    chain = random.Random(5).sample(range(2000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(5000, 6000)),
        (7000, 7000),
    ]
    checkpoints = []

    def checkpoint(df):
        checkpoints.append(spill(df))
        return checkpoints[-1]

    prepare_workers(spark)
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        roots = connected_components(
            make_df(spark, "node long, other long", edges), checkpoint
        )
    assert_rows_equal(
        roots,
        [(node, 0) for node in chain]
        + [(node, 5000) for node in [9000, *range(5000, 6000)]],
    )
    assert 1 < len(checkpoints) / 2 <= np.log2(len(chain))


def test_binomial_threshold_is_largest_count_within_miss_rate():
    threshold = binomial_threshold(40, 0.9, 1e-4)
    pmf = binomial_pmf(40, 0.9)
    assert pmf[:threshold].sum() <= 1e-4 < pmf[: threshold + 1].sum()
