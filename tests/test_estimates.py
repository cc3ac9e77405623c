"""Validate sketches against exact results, and models against held-out data."""

import random
from datetime import date

import numpy as np
import pytest
from fleetgauge.plans import waits, waits_sql
from tests.build import rows, write_tables, table, values
from tests.compare import run_sql
from tests.random_fleet import generate_fleet


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_fleet(seed=0)
    ).root


def index_by_key(arrow_table):
    """Return the rows of an Arrow table as a dict keyed by the first two columns."""
    records = [tuple(row.values()) for row in arrow_table.to_pylist()]
    return {row[:2]: row[2:] for row in records}


def test_each_server_is_assigned_to_nearest_centroid(spark, data_dir):
    clusters = (
        waits.wait_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("server")
        .sort_index()
    )
    latest_waits = (
        run_sql(waits_sql.LATEST_WAITS, data_dir).to_pandas().query("wait_time_ms > 0")
    )
    wait_times = latest_waits.pivot(
        index="server", columns="wait_type", values="wait_time_ms"
    ).fillna(0)
    profiles = wait_times.div(wait_times.sum(axis=1), axis=0)
    centroids = profiles.groupby(clusters.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(min(5, len(profiles.drop_duplicates()))))
    assert clusters.top_wait.to_dict() == profiles.idxmax(axis=1).to_dict()
    assert list(clusters.cluster) == list(distances.argmin(axis=1))
    assert list(clusters.distance) == pytest.approx(distances.min(axis=1), abs=1e-6)


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))
