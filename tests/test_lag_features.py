"""The stored lag table against a plain pandas rebuild from the reference grid SQL."""

import numpy as np
import regex

from marketlens.plans.studies import store_lag_features
from marketlens.sqlref import reference_sql
from tests.conftest import duck_for

TOK = regex.compile(r"[\p{L}\p{N}]+")


def shares(text):
    toks = TOK.findall(text.lower()) if isinstance(text, str) else []
    v = np.zeros(16)
    for t in toks:
        v[min(len(t), 16) - 1] += 1
    return v / len(toks) if toks else v


def test_lag_table_brute_force(spark, small_dir):
    grid = duck_for(small_dir).sql(reference_sql("article_grid")).df()
    grid = grid.sort_values(["block_start", "article_number"]).reset_index(drop=True)
    vecs = [shares(t) for t in grid.text]
    got = store_lag_features(spark, small_dir).toPandas()
    got["block_start"] = got.block_start.astype("datetime64[us]")
    got = got.sort_values(["block_start", "article_number"]).reset_index(drop=True)
    assert len(got) == len(grid)
    assert (got.article_number.to_numpy() == grid.article_number.to_numpy()).all()
    for i, row in got.iterrows():
        assert np.allclose(row.vec, vecs[i])
        if i < 5:
            assert row.vec_lag is None
        else:
            assert np.allclose(row.vec_lag, vecs[i - 5])
