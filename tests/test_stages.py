"""The ML pipeline of feature stages gives the assembled feature table."""

from pyspark.ml import Pipeline

from mkopo.operators.stages import (
    CustomerAggregates,
    DateParts,
    KnnImputer,
    PopulationScaler,
    ServedOneHot,
    WoeEncoder,
)
from mkopo.plans import features as feat
from mkopo.plans import jobs
from mkopo.schema import FEATURE_COLUMNS
from tests.compare import same_value


def test_pipeline_matches_assembled_features(spark, small_dir):
    base = jobs.deduped(spark, small_dir)
    pipeline = Pipeline(
        stages=[DateParts(), WoeEncoder(), CustomerAggregates(), KnnImputer(), PopulationScaler(), ServedOneHot()]
    )
    got = pipeline.fit(base).transform(base).select("TransactionId", *FEATURE_COLUMNS)
    want = feat.assemble_features(base, keep=())
    g = {r[0]: r for r in got.collect()}
    w = {r[0]: r for r in want.collect()}
    assert g.keys() == w.keys()
    for k, row in w.items():
        assert all(same_value(a, b) for a, b in zip(g[k], row)), k
