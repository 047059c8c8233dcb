import sys
import unicodedata
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pytest import approx

from tests.brute_force import (
    clean_words,
    cosine_cluster_metrics,
    run_reference_sql,
    tfidf,
)
from tests.support import column, collect_rows
from vigia.functions.strings import ascii_form, to_ascii
from vigia.text.cleaning import description_clean
from vigia.text.latent import title_latent_vectors
from vigia.text.terms import theme_term_labels
from vigia.text.theme_vectors import (
    theme_cluster_quality,
    theme_keywords,
    theme_representatives,
)

# Synthetic titles (with fictitious addresses) mapped to their expected cleaned text.
CLEANED = {
    None: "",
    "Problem: High CPU on srv-01_a, see https://wiki.example/x or mail noc@example.org": "see mail",
    "SERVIÇO indisponível; serviço lento": "servico indisponivel servico lento",
    "ﬁla ＣＨＥＩＡ 接続 tra🔥vada": "fila cheia travada",
    "team ２ avisado, void 12 epic-7": "avisado void epic",
    "srv12é caiu id 5-é fim": "srv caiu fim",
    "@inicio fim@ meio a@b\x1fdepois": "inicio fim meio depois",
}


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents(data_dir):
    themed_pdf = (
        run_reference_sql("themed_rows", data_dir).set_index("numero").sort_index()
    )
    return themed_pdf[themed_pdf.descricao_resumida.map(clean_words).astype(bool)]


def ranked_terms(centroid):
    return sorted(
        centroid.index[centroid > 0], key=lambda term: (-round(centroid[term], 9), term)
    )


def test_cleans_edge_case_titles(spark, tables):
    cleaned_df = description_clean(
        spark, tables(incidents=[{"descricao_resumida": title} for title in CLEANED])
    )
    assert column(cleaned_df, "texto_limpo") == list(CLEANED.values())
    assert [" ".join(clean_words(title)) for title in CLEANED] == list(CLEANED.values())


def test_to_ascii_matches_ascii_form_for_all_characters(spark):
    characters = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in ("Cs", "Cn")
    ]
    texts = [
        "a".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    df = spark.createDataFrame(enumerate(texts), "id int, text string")
    assert column(df.withColumn("plain", to_ascii(df.text)), "plain", "id") == list(
        map(ascii_form, texts)
    )


def test_cleaning_does_not_truncate_long_titles(spark, tables):
    title = "x" * 200_000 + " final"
    assert column(
        description_clean(spark, tables(incidents=[{"descricao_resumida": title}])),
        "texto_limpo",
    ) == [title]


def test_cleaning_matches_brute_force(spark, medium_dir):
    expected_tokens = (
        run_reference_sql("silver_incidents", medium_dir)
        .set_index("numero")
        .descricao_resumida.map(clean_words)
    )
    actual = {
        row.numero: (row.texto_limpo, row.palavras)
        for row in description_clean(spark, medium_dir).collect()
    }
    assert actual == {
        number: (" ".join(tokens), len(tokens))
        for number, tokens in expected_tokens.items()
    }


def test_keywords_match_brute_force(spark, data_dir, documents):
    centroids = tfidf(documents.descricao_resumida).groupby(documents.tema).mean()
    expected = [
        {
            "tema": theme,
            "palavra": term,
            "posicao": rank,
            "score": approx(centroid[term]),
        }
        for theme, centroid in centroids.iterrows()
        for rank, term in enumerate(ranked_terms(centroid)[:15], start=1)
    ]
    assert (
        collect_rows(theme_keywords(spark, data_dir).orderBy("tema", "posicao"))
        == expected
    )


def test_representatives_match_brute_force(spark, data_dir, documents):
    expected = []
    for theme, vectors in tfidf(documents.descricao_resumida).groupby(documents.tema):
        similarity = vectors @ vectors.mean() / np.linalg.norm(vectors.mean())
        number = similarity.index[similarity >= similarity.max() - 1e-9].min()
        size_stats = (len(vectors), approx(100 * len(vectors) / len(documents)))
        representative = (
            number,
            documents.descricao_resumida[number],
            approx(similarity[number]),
        )
        expected.append(
            (
                theme,
                *size_stats,
                " | ".join(ranked_terms(vectors.mean())[:5]),
                *representative,
            )
        )
    assert theme_representatives(spark, data_dir).orderBy("tema").collect() == expected


def test_separation_metrics_match_pairwise_brute_force(spark, data_dir, documents):
    vectors = tfidf(documents.descricao_resumida).to_numpy()
    themes = documents.tema.to_numpy()
    expected = (
        vectors.any(axis=1).sum(),
        len(set(themes[vectors.any(axis=1)])),
        *cosine_cluster_metrics(vectors, themes),
    )
    assert tuple(theme_cluster_quality(spark, data_dir).first()) == approx(expected)


def make_themed_tables(tables, titles_by_theme):
    pairs = [
        (theme, title) for theme, titles in titles_by_theme.items() for title in titles
    ]
    return tables(
        incidents=[{"descricao_resumida": title} for _, title in pairs],
        theme_labels=[{"tema": theme} for theme, _ in pairs],
    )


def test_cluster_quality_handles_600_themes_with_full_vocabulary(spark, tables):
    words = [
        "zq" + "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 600 * 30)
    ]
    input_dir = make_themed_tables(
        tables, {theme: [" ".join(words[theme::600])] * 2 for theme in range(600)}
    )
    assert tuple(theme_cluster_quality(spark, input_dir).first()) == (
        1200,
        600,
        approx(1),
        0.0,
        None,
    )


@pytest.mark.parametrize("dimensions", [5, 100])
def test_latent_vectors_retain_nearly_as_much_energy_as_exact_svd(
    spark, small_dir, dimensions
):
    latent_pdf = (
        title_latent_vectors(spark, small_dir, dimensions)
        .toPandas()
        .set_index("numero")
        .sort_index()
    )
    titles = (
        run_reference_sql("silver_incidents", small_dir)
        .set_index("numero")
        .sort_index()
        .descricao_resumida
    )
    vectors = tfidf(titles[titles.map(clean_words).astype(bool)])
    energy = np.stack(latent_pdf.vetor) ** 2
    svd_energy = np.linalg.svd(vectors, compute_uv=False)[:dimensions] ** 2
    assert latent_pdf.termos.to_dict() == (vectors > 0).sum(
        axis=1
    ).to_dict() and energy.shape[1] == len(svd_energy)
    assert (
        0.99 * svd_energy.sum() <= energy.sum() <= svd_energy.sum() + 1e-9
        and (np.diff(energy.sum(axis=0)) <= 1e-9).all()
    )
    assert (
        np.allclose(latent_pdf.retido, energy.sum(axis=1))
        and latent_pdf.retido.max() <= 1 + 1e-9
    )


def test_cluster_quality_with_identical_titles_in_each_theme(spark, tables):
    input_dir = make_themed_tables(
        tables,
        {
            0: ["fila cheia hoje"] * 3,
            1: ["rede lenta agora"] * 7,
            2: ["rede lenta agora"],
        },
    )
    assert tuple(theme_cluster_quality(spark, input_dir).first()) == (
        11,
        3,
        approx(3 / 11),
        0.0,
        None,
    )


def test_theme_with_only_out_of_vocabulary_terms_has_empty_label(spark, tables):
    input_dir = make_themed_tables(
        tables, {0: ["fila cheia"] * 2, 1: ["unico", "outro"]}
    )
    summary = theme_representatives(spark, input_dir).where("tema = 1").first()
    assert (
        summary.quantidade,
        summary.rotulo,
        summary.descricao,
        summary.similaridade,
    ) == (2, "", "unico", 0.0)


def test_labels_fall_back_to_cluster_id_and_stay_unique(spark, tables):
    input_dir = make_themed_tables(
        tables, {0: ["fila cheia", "fila"], 1: ["fila"], 2: [None], 3: ["rede lenta"]}
    )
    labels = column(theme_term_labels(spark, input_dir), "rotulo", "tema")
    assert labels == ["fila (c0)", "fila (c1)", "Cluster 2", "lenta · rede"]
