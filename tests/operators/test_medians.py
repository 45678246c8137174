"""Test that medians remain exact when values are prefiltered to a candidate range."""

import random
import statistics

from firmtrail.operators.medians import aggregate_with_medians
from tests.support.compare import assert_same_rows


def test_medians_are_exact(spark):
    rng = random.Random(7)
    groups = {
        "odd count": [rng.lognormvariate(0, 3) for _ in range(20_001)],
        "even count": [rng.uniform(-1, 1) for _ in range(10_000)],
        "two far halves": [0.0] * 2_000 + [1e12] * 2_000,
        "mostly one value": [5.0] * 3_000 + [rng.random() for _ in range(500)],
        "just large enough": [float(number) for number in range(400)],
        "small": [1.0, 4.0, None],
        "only nulls": [None, None],
        None: [float(number) for number in range(1_000)],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    rng.shuffle(rows)
    result = aggregate_with_medians(
        spark.createDataFrame(rows, "name string, value double"),
        ["name"],
        {"middle": "value", "negated": "-value"},
        "count(*) AS n",
    )
    expected = []
    for name, values in groups.items():
        non_null_values = [value for value in values if value is not None]
        median = statistics.median(non_null_values) if non_null_values else None
        expected.append(
            {
                "name": name,
                "n": len(values),
                "middle": median,
                "negated": median and -median,
            }
        )
    assert_same_rows(result, expected)
