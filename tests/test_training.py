import numpy as np
import pytest

from riskspark.operators import features as FT
from riskspark.schema import FeatureSpec

SPEC = FeatureSpec(key="id", numeric=("x1", "x2"), categorical=("c",), label="default")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    n = 600
    x1, x2 = rng.normal(size=n), rng.normal(3, 2, size=n)
    c = rng.choice(["a", "b", "c", "rare"], size=n, p=[0.5, 0.3, 0.19, 0.01])
    z = 0.8 * x1 - 0.3 * x2 + np.where(c == "b", 0.7, 0.0)
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    data = [(i, float(a), float(b), str(k), int(t)) for i, (a, b, k, t) in enumerate(zip(x1, x2, c, y))]
    return spark.createDataFrame(data, "id bigint, x1 double, x2 double, c string, default int").cache()


def design(rows, prep):
    got = FT.assemble(rows, prep, SPEC).orderBy("id").collect()
    x = np.array([[1.0] + r["features"] for r in got])
    y = np.array([r["default"] for r in got], dtype=float)
    return x, y


def test_sets_of_parts_learn_what_their_rows_alone_give(rows):
    parts = rows.selectExpr("*", "cast(id % 3 as int) part").toPandas()
    parts.loc[parts.id % 7 == 0, ["x1", "c"]] = None
    known = {0: [1, 2], 1: [0, 2], 5: [0]}
    table = rows.sparkSession.createDataFrame(parts.astype(object).where(parts.notna(), None).values.tolist(),
                                              "id bigint, x1 double, x2 double, c string, default int, part int")
    learned = FT.fit_preprocessings(table, "part", parts.groupby("part").size().to_dict(), known, SPEC)
    assert learned.keys() == known.keys()
    for number, prep in learned.items():
        own = parts[parts.part.isin(known[number])]
        for f, fill, mean, sd, scale in prep.numeric:
            filled = own[f].fillna(own[f].median())
            assert (fill, mean, sd) == pytest.approx((own[f].median(), filled.mean(), filled.std(ddof=0))) and scale == sd
        assert prep.fills == {"c": own.c.mode()[0]} and prep.levels == {"c": tuple(sorted(own.c.dropna().unique()))}
