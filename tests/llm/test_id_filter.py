import numpy as np

from wardwise.llm import id_filter


def test_filter_grows_with_the_values_and_misses_none(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "LEAST_BITS", 1 << 10)
    values = np.arange(0, 50_000, 5)
    found = id_filter.build_filter(spark.range(0, 50_000, 5), "id")
    assert 64 * len(found.table) == id_filter.bits_for(len(values)) == 1 << 19
    assert found.may_hold(values).all()
    assert found.may_hold(np.arange(1, 50_000, 5)).mean() < 0.01


def test_size_is_bounded():
    assert id_filter.bits_for(0) == id_filter.LEAST_BITS
    assert id_filter.bits_for(10**12) == id_filter.MOST_BITS
