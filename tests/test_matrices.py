import numpy as np
import pyarrow as pa
import pytest

from clickloom.models import range_finder, spectrum, svd, thin_matrix
from clickloom.operators import matrix
from clickloom.plans.learning import matrices, matrices_sql
from clickloom.plans.news.recommendation import visit_matrix_singular_values
from clickloom.workspace import materialize
from tests.brute_force import to_dense_matrix, count_visits
from tests.support import (
    read_data_lines,
    collect_sorted_rows,
    run_sql,
    write_file,
    write_source,
)

CELLS_SCHEMA = "row_id bigint, col_id bigint, entry_value double"


def load_local_matrix(source):
    return np.array(
        [
            values
            for _, values in run_sql(
                source, f"{matrices_sql.ROW_VECTORS} ORDER BY 1"
            ).fetchall()
        ]
    )


def collect_svd_factors(loadings_df):
    loadings = loadings_df.toPandas()
    u, v = (
        loadings[loadings.side == side]
        .pivot(index="vector_id", columns="component", values="loading")
        .to_numpy()
        for side in "UV"
    )
    return u, loadings.groupby("component").sigma.first().to_numpy(), v


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_svd_factors_are_orthonormal_and_reconstruct_matrix(spark, request, tables):
    source = request.getfixturevalue(tables)
    original, (u, sigma, v) = load_local_matrix(source), collect_svd_factors(
        matrices.svd_factors(spark, source)
    )
    rank = np.linalg.matrix_rank(original)
    assert sigma == pytest.approx(np.linalg.svd(original, compute_uv=False)[:rank])
    assert np.allclose(u.T @ u, np.eye(rank), atol=1e-9) and np.allclose(
        v.T @ v, np.eye(rank), atol=1e-9
    )
    assert np.allclose(u * sigma @ v.T, original, atol=1e-9)

    cells = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(matrices.svd_reconstruct(spark, source))
        ]
    )
    assert np.allclose(cells, original.reshape(-1, 1), atol=1e-9)


def test_svd_of_text_entries_writes_factors_to_configured_directories(spark, tmp_path):
    write_file(tmp_path / "matrix" / "entries.tsv", "0\t0\t3\n4\t1\t-1\n4\t1\t-3e0\n")
    output_dirs = {
        f"{name}_output": str(tmp_path / f"my {name}") for name in ("u", "sigma", "v")
    }
    matrices.svd_factors(spark, str(tmp_path), **output_dirs)
    u, sigma, v = (
        sorted(line.replace("-", "") for line in read_data_lines(path))
        for path in output_dirs.values()
    )
    assert (u, sigma, v) == (
        ["0\t0.0\t1.0", "4\t1.0\t0.0"],
        ["1\t4.0", "2\t3.0"],
        ["0\t0.0\t1.0", "1\t1.0\t0.0"],
    )
    assert collect_svd_factors(
        matrices.svd_factors(spark, str(tmp_path), components=1)
    )[1] == pytest.approx([4.0])


def test_qr_tree_reduction_preserves_tiny_singular_value(table):
    rng = np.random.default_rng(3)
    sigma = [1, 1e-3, 1e-9]
    left, right = (np.linalg.qr(rng.normal(size=(size, 3)))[0] for size in (200, 3))
    vectors_df = table(
        enumerate((left * sigma @ right).tolist()), matrix.VECTOR_SCHEMA
    ).repartition(7)
    r_factor = matrix.triangular_factor(vectors_df, 3, merge_cells=1)
    assert np.linalg.svd(r_factor, compute_uv=False) == pytest.approx(
        sigma, rel=1e-6, abs=0
    )


@pytest.mark.parametrize(
    "entries, cells", [([], []), ([(5, 1, 0.0)], [(5, 0, 0.0, 0.0), (5, 1, 0.0, 0.0)])]
)
def test_empty_and_zero_matrices_have_no_components(spark, tmp_path, entries, cells):
    source = write_source(tmp_path, matrix_entries=entries)
    assert collect_sorted_rows(matrices.svd_factors(spark, source)) == []
    assert collect_sorted_rows(matrices.svd_reconstruct(spark, source)) == cells


def test_dense_row_svd_uses_line_numbers_as_row_ids(spark, tmp_path):
    # The malformed lines are synthetic.
    write_file(
        tmp_path / "rows.txt",
        " 3.  0 0 \n1 2\n\n0 -.5e1 +0\r\n1 NaN 1\n1 1e999 1\n1 x 1\n0 0 0\n",
    )
    loadings_df = matrices.svd_dense_rows(spark, str(tmp_path / "rows.txt"))
    u, sigma, v = collect_svd_factors(loadings_df)
    assert collect_sorted_rows(
        loadings_df.where("side = 'U' AND component = 1").select("vector_id")
    ) == [(0,), (3,), (7,)]
    assert sigma == pytest.approx([5, 3]) and np.allclose(
        u * sigma @ v.T, [[3, 0, 0], [0, -5, 0], [0, 0, 0]]
    )


def assert_reconstructs_matrix(factors, original):
    u, sigma, v = factors
    assert sigma == pytest.approx(
        np.linalg.svd(original, compute_uv=False)[: np.linalg.matrix_rank(original)]
    )
    assert np.allclose(u.T @ u, np.eye(len(sigma)), atol=1e-8) and np.allclose(
        v.T @ v, np.eye(len(sigma)), atol=1e-8
    )
    assert np.allclose(u * sigma @ v.T, original, atol=1e-9)


def test_svd_handles_wide_matrix_with_outlier_column_index(spark, tmp_path):
    original = np.zeros((4, 20_001))
    rng = np.random.default_rng(5)
    original[rng.integers(4, size=4_201), [*range(4_200), 20_000]] = rng.normal(
        size=4_201
    )
    original[0, :4_200] += 1
    entries = [
        (int(row), int(column), original[row, column])
        for row, column in zip(*original.nonzero())
    ]
    cells_df = matrices.svd_reconstruct(
        spark, write_source(tmp_path, matrix_entries=entries), str(tmp_path)
    )
    assert np.allclose(
        [row[2:] for row in collect_sorted_rows(cells_df)],
        original.reshape(-1, 1),
        atol=1e-9,
    )
    output_dirs = svd.FactorFolders(
        *(str(tmp_path / name) for name in ("u", "sigma", "v"))
    )
    assert_reconstructs_matrix(
        collect_svd_factors(svd.Decomposition.read(spark, output_dirs).loadings()),
        original,
    )


def test_unmergeable_column_panels_are_orthogonalized_by_rotation(table):
    rng = np.random.default_rng(6)
    left, right = (np.linalg.qr(rng.normal(size=(size, 7)))[0] for size in (30, 7))
    original = left * np.logspace(0, -5, 7) @ right
    factors = svd.decompose_rows(
        table(enumerate(original.tolist()), matrix.VECTOR_SCHEMA),
        7,
        1e-6,
        panel_columns=3,
    )
    assert_reconstructs_matrix(collect_svd_factors(factors.loadings()), original)
    assert np.allclose(
        [row[2] for row in collect_sorted_rows(factors.multiply_back(tile_rows=4))],
        original.ravel(),
    )


def materialize_cells(spark, dense_matrix):
    row_ids, col_ids = dense_matrix.nonzero()
    cells = pa.table(
        {
            "row_id": row_ids,
            "col_id": col_ids.astype(np.int32),
            "entry_value": dense_matrix[row_ids, col_ids],
        }
    )
    return materialize(spark.createDataFrame(cells))


def test_truncated_svd_of_wide_matrix_factorizes_only_thin_blocks(spark, monkeypatch):
    rng = np.random.default_rng(7)
    original = np.zeros((200, 50_000))
    block_widths = []
    for _ in range(2):
        original[rng.integers(200, size=50_000), np.arange(50_000)] = rng.uniform(
            0.5, 1.5, 50_000
        )
    original /= np.arange(1, 201)[:, None]
    real_triangular_factor = thin_matrix.triangular_factor
    monkeypatch.setattr(
        thin_matrix,
        "triangular_factor",
        lambda df, width: block_widths.append(width)
        or real_triangular_factor(df, width),
    )

    factors = svd.decompose(materialize_cells(spark, original), 1e-6, components=20)
    u, v = (
        np.stack(factor_df.toArrow().sort_by("row_id")["row_values"].to_numpy())
        for factor_df in (factors.u, factors.v)
    )
    sigma = np.sqrt(np.linalg.eigvalsh(original @ original.T))[::-1]
    assert factors.sigma == pytest.approx(sigma[:20], rel=1e-8)
    assert np.allclose(u.T @ u, np.eye(20), atol=1e-8) and np.allclose(
        v.T @ v, np.eye(20), atol=1e-8
    )
    for residual in (
        original @ v - u * factors.sigma,
        original.T @ u - v * factors.sigma,
    ):
        assert np.linalg.norm(residual, axis=0).max() < 1e-6 * sigma[0]
    assert max(block_widths) <= 200


def test_sketch_size_doubles_until_tiny_singular_values_are_captured(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    left, right = (np.linalg.qr(rng.normal(size=(size, 5)))[0] for size in (20, 60))
    original = left * np.logspace(0, -5.5, 5) @ right.T
    monkeypatch.setattr(range_finder, "FIRST_SKETCH", 4)
    assert_reconstructs_matrix(
        collect_svd_factors(
            svd.decompose(materialize_cells(spark, original), 1e-6).loadings()
        ),
        original,
    )


def test_wide_zero_matrix_has_no_components(table):
    factors = svd.decompose(table([(3, 99, 0.0)], CELLS_SCHEMA), 1e-6, components=2)
    assert (factors.sigma, collect_sorted_rows(factors.u), factors.v.count()) == (
        [],
        [(3, [])],
        100,
    )


def test_visit_matrix_singular_values_match_dense_svd(spark, sample, empty):
    sigma = np.linalg.svd(to_dense_matrix(count_visits(sample)), compute_uv=False)
    expected = np.column_stack(
        [np.arange(1, 13), sigma[:12], sigma[:12] ** 2 / (sigma**2).sum()]
    )
    assert np.allclose(
        collect_sorted_rows(visit_matrix_singular_values(spark, sample)),
        expected,
        rtol=1e-4,
    )
    assert visit_matrix_singular_values(spark, empty).isEmpty()


SINGULAR_VALUE_CASES = {
    "repeated": [9, 9, 4, *np.linspace(1, 0.1, 27)],
    "low rank": [5, 2],
    "flat": np.linspace(1, 0.95, 120),
}


@pytest.mark.parametrize(
    "sigma", SINGULAR_VALUE_CASES.values(), ids=SINGULAR_VALUE_CASES
)
def test_recovers_known_leading_singular_values(table, sigma):
    rng = np.random.default_rng(4)
    left, right = (
        np.linalg.qr(rng.normal(size=(size, len(sigma))))[0] for size in (150, 120)
    )
    cells = [
        (row << 40, -column, value)
        for (row, column), value in np.ndenumerate(left * sigma @ right.T)
    ]
    assert spectrum.leading_singular_values(
        materialize(table(cells, CELLS_SCHEMA)), 3
    ) == pytest.approx(sigma[:3], rel=1e-4)
