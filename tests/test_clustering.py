from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.brute_force import (
    clean_words,
    cosine_cluster_metrics,
    centroid_distances,
    silhouette,
    standardised_features,
    run_reference_sql,
    tfidf,
)
from tests.support import assert_same_rows, at, column, collect_rows
from vigia.models import attributes
from vigia.models.attributes import (
    FeatureSpace,
    feature_scaling,
    find_frequent_values,
    with_attributes,
)
from vigia.models.regimes import (
    apply_regime_clusters,
    cluster_regimes,
    regime_clustering,
    regime_k_selection,
    regime_pca_variance,
)
from vigia.models.themes import (
    apply_title_clusters,
    text_cluster_grid_selection,
    text_theme_clustering,
    with_mean_rank,
)
from vigia.warehouse.silver import read_silver

OPENED = {"aberto": at("2025-12-01 10:00")}


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_stored_vectors_match_standardised_features(spark, awkward_dir, store, tables):
    feature_scaling(spark, awkward_dir, store.root)
    space = FeatureSpace.load(store, "modelos/espaco_atributos")
    feature_stats, expected = space.axes.orderBy(
        "indice"
    ).toPandas(), standardised_features(awkward_dir)
    feature_names = [
        name if name in expected else f"{name}_{value}"
        for name, value in zip(feature_stats.atributo, feature_stats.valor)
    ]
    expected = expected[feature_names]
    for incident_id, indices, values in store.read("vetores_incidentes").collect():
        vector = -(feature_stats.media / feature_stats.desvio).to_numpy()
        vector[indices] += values
        assert np.allclose(vector, expected.loc[incident_id])

    new_incidents = [
        {**OPENED, "grupo_designado": team} for team in ("Team01", "new", None)
    ]
    new_incidents_df = read_silver(spark, tables(incidents=new_incidents))
    known, unseen, missing = column(
        space.encode(with_attributes(new_incidents_df, space.kept)), "indices"
    )
    assert unseen == missing and len(known) == len(unseen) + 1


def make_asset_incidents(spark, assets, opened=OPENED["aberto"]):
    schema = "aberto timestamp_ntz, item_configuracao string, categoria string, subcategoria string"
    return spark.createDataFrame(
        [(opened, asset, "rede", None) for asset in assets], schema
    )


def test_rare_assets_are_pruned_before_counting(spark, monkeypatch):
    original_top, row_counts = attributes.top, []

    def spy_top(counts_df, *args):
        row_counts.append(counts_df.count())
        return original_top(counts_df, *args)

    monkeypatch.setattr(attributes, "top", spy_top)
    common = [f"common{i:02d}" for i in range(100)]
    rare = [f"rare{i}" for i in range(10_000)]
    assert (
        find_frequent_values(make_asset_incidents(spark, common * 30 + rare))[
            "item_configuracao"
        ]
        == common
    )
    assert sum(row_counts) < len(rare) / 10


@pytest.mark.parametrize(
    "assets",
    [
        [],
        [None],
        [None, "", " ", "a", "a", "A"],
        [None] * 50 + [f"IC{i % 5000}" for i in range(5090)],
    ],
    ids=["empty", "null", "few", "ties"],
)
def test_frequent_values_are_exact_top_k_of_dated_incidents(spark, assets):
    counts = Counter(asset for asset in assets if asset is not None)
    top_assets = sorted(counts, key=lambda asset: (-counts[asset], asset))[:100]
    frequent_values = find_frequent_values(
        make_asset_incidents(spark, assets).union(
            make_asset_incidents(spark, ["undated"] * 9, opened=None)
        )
    )
    assert frequent_values == {
        "item_configuracao": sorted(top_assets),
        "categoria": ["rede"] if assets else [],
        "subcategoria": [],
    }


@pytest.mark.parametrize("incidents", [1, 3], ids=["tied", "ahead"])
def test_finds_top_asset_despite_hash_collisions_among_rare_assets(
    spark, monkeypatch, incidents
):
    monkeypatch.setitem(attributes.TOP_VALUE_LIMITS, "item_configuracao", 1)
    names_df = spark.range(100_000).selectExpr("'rare' || id AS name")
    colliding_assets = column(
        names_df.where("pmod(hash(name), 4096) = 0"), "name", "name"
    )
    assert len(colliding_assets) > 10
    assert find_frequent_values(
        make_asset_incidents(spark, colliding_assets + ["leader"] * incidents)
    )["item_configuracao"] == ["leader"]


def test_regimes_converge_and_are_named_by_profile(spark, data_dir, store):
    regimes_df = regime_clustering(spark, data_dir, store.root)
    regimes = regimes_df.toPandas().set_index("numero")
    points = standardised_features(data_dir).loc[regimes.index].to_numpy()
    assigned_distances, nearest_distances = centroid_distances(
        points, regimes.cluster.to_numpy()
    )
    assert sorted(regimes.index) == sorted(
        standardised_features(data_dir).index
    ) and set(regimes.cluster) == {0, 1, 2}
    assert (
        np.allclose(regimes.distancia, assigned_distances)
        and (nearest_distances < assigned_distances - 1e-9).mean() < 0.01
    )
    is_high_priority = (
        run_reference_sql("silver_incidents", data_dir).set_index("numero").prioridade
        == "2 - Alta"
    )
    high_priority_rate = is_high_priority.groupby(regimes.cluster_nome).mean()
    assert regimes.cluster_nome.value_counts().idxmax() == "Ruído de monitoramento"
    assert high_priority_rate["Cauda crítica"] >= high_priority_rate["Operação geral"]
    repartitioned_df = cluster_regimes(
        read_silver(spark, data_dir).repartition(7), store.child("again")
    )
    assert_same_rows(collect_rows(repartitioned_df), collect_rows(regimes_df))
    assert_same_rows(
        collect_rows(apply_regime_clusters(read_silver(spark, data_dir), store)),
        collect_rows(regimes_df),
    )


def test_regime_clustering_skips_sort_when_initial_centroids_converge(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(
        "vigia.models.regimes.for_many_passes",
        lambda *_: pytest.fail("The points were sorted."),
    )
    regimes = regime_clustering(spark, small_dir).toPandas().set_index("numero")
    points = standardised_features(small_dir).loc[regimes.index].to_numpy()
    assigned_distances, nearest_distances = centroid_distances(
        points, regimes.cluster.to_numpy()
    )
    assert np.allclose(regimes.distancia, assigned_distances) and np.allclose(
        assigned_distances, nearest_distances
    )


def test_regime_clustering_avoids_tiny_outlier_clusters(spark, medium_dir):
    assert (
        regime_clustering(spark, medium_dir)
        .toPandas()
        .cluster.value_counts(normalize=True)
        .min()
        > 0.05
    )


@pytest.mark.parametrize("teams", [1, 2, 3])
def test_low_cardinality_input_gets_one_cluster_per_distinct_point(
    spark, tables, teams
):
    input_dir = tables(
        incidents=[
            {**OPENED, "grupo_designado": f"Team{n}"}
            for n in range(teams)
            for _ in range(10**n)
        ]
    )
    regimes_df = regime_clustering(spark, input_dir)
    assert set(column(regimes_df, "cluster")) == set(range(teams)) and set(
        column(regimes_df, "distancia")
    ) == {0}
    assert column(regime_k_selection(spark, input_dir), "k", "k") == list(
        range(2, teams + 1)
    )


def test_k_selection_computes_metrics_on_all_points(spark, small_dir):
    metrics = (
        regime_k_selection(spark, small_dir).toPandas().set_index("k").sort_index()
    )
    points = standardised_features(small_dir)
    assert list(metrics.index) == list(range(2, 11)) and set(metrics.pontos) == {
        len(points)
    }
    assert metrics.inercia_total.to_numpy() == approx((points**2).to_numpy().sum())
    assert metrics.inercia[10] < metrics.inercia[2] < metrics.inercia_total[2]
    assert list(metrics.index[metrics.escolhido]) == [metrics.silhueta.idxmax()]

    labels = (
        regime_clustering(spark, small_dir)
        .toPandas()
        .set_index("numero")
        .cluster[points.index]
        .to_numpy()
    )
    squared_norms = (points**2).sum(axis=1).to_numpy()
    squared_distances = (
        squared_norms
        + squared_norms[:, None]
        - 2 * points.to_numpy() @ points.to_numpy().T
    )
    assert metrics.inercia[3] == approx(
        (centroid_distances(points.to_numpy(), labels)[0] ** 2).sum()
    )
    assert metrics.silhueta[3] == approx(silhouette(squared_distances, labels))


def test_pca_variances_match_covariance_eigenvalues(spark, data_dir):
    eigenvalues = np.linalg.eigvalsh(np.cov(standardised_features(data_dir).T, ddof=0))[
        ::-1
    ]
    cumulative_ratio = eigenvalues.cumsum() / eigenvalues.sum()
    num_components = (cumulative_ratio <= 0.9).sum() + 1
    components = regime_pca_variance(spark, data_dir).orderBy("componente").toPandas()
    assert list(components.variancia) == approx(list(eigenvalues[:num_components]))
    assert list(components.acumulada) == approx(list(cumulative_ratio[:num_components]))


@pytest.mark.slow
def test_theme_clustering_uses_best_grid_search_candidate(spark, data_dir, store):
    themes = (
        text_theme_clustering(spark, data_dir, store.root)
        .toPandas()
        .set_index("numero")
        .sort_index()
    )
    titles = (
        run_reference_sql("silver_incidents", data_dir)
        .set_index("numero")
        .sort_index()
        .descricao_resumida
    )
    assert (
        themes.descricao_original.to_dict()
        == titles[titles.map(clean_words).astype(bool)].to_dict()
    )
    grid = text_cluster_grid_selection(spark, data_dir).toPandas()
    (best,) = grid[grid.escolhido].itertuples()
    assert len(grid) == 12 and set(grid.documentos) == {len(themes)}
    assert set(zip(themes.config, themes.k)) == {(best.config, best.k)}
    assert themes.cluster.between(0, best.k - 1).all()
    vectors = tfidf(themes.descricao_original, best.config).to_numpy()
    labels = themes.cluster.to_numpy()
    raw_metrics = (best.silhueta, best.davies_bouldin, best.calinski_harabasz)
    metrics = [None if pd.isna(value) else value for value in raw_metrics]
    assert metrics == approx(cosine_cluster_metrics(vectors, labels), abs=1e-9)
    assigned_distances, nearest_distances = centroid_distances(vectors, labels)
    assert (nearest_distances < assigned_distances - 1e-9).mean() < 0.02
    assert sum(column(store.read("metricas/temas_resumo"), "quantidade")) == len(themes)
    assert (
        dict(apply_title_clusters(read_silver(spark, data_dir), store).collect())
        == themes.cluster.to_dict()
    )


@pytest.mark.slow
def test_out_of_vocabulary_titles_are_assigned_a_theme(spark, tables):
    input_dir = tables(
        incidents=[{"descricao_resumida": title} for title in ("fila", "rede", None)]
    )
    assert column(text_theme_clustering(spark, input_dir), "cluster") == [0, 0]


def test_mean_rank_averages_ties_and_ranks_nulls_last(spark):
    schema = "config string, k int, silhueta double, davies_bouldin double, calinski_harabasz double"
    rows = [
        ("char_3_5", 4, 0.5, 1.0, 9.0),
        ("word_1_2", 8, 0.5, 1.0, 9.0),
        ("word_1_2", 12, None, 0.5, None),
    ]
    ranked_df = with_mean_rank(spark.createDataFrame(rows, schema))
    assert column(ranked_df, "score_geral", "k") == approx([5 / 9, 5 / 9, 5 / 6])
    assert column(ranked_df, "escolhido", "k") == [False, True, False]
