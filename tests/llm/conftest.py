import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    generate_prose,
)


def _write_corpus_tables(spark, output_dir, documents, pages, labels) -> str:
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("pages", pages, PAGES_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write an edge-case corpus and return its directory.

    Covers nulls in every column, duplicate rows and IDs, a line repeated across documents
    and a very long text.
    """
    shared_line = "\n  All Rights Reserved By Nobody "
    documents = [
        (doc_id, text, "en", "a", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [
        (None, None, None, None, None),
        (None, generate_prose(80, "no id") + shared_line, None, None, None),
        (20, generate_prose(90, "twin") + shared_line.lower(), "de", "b", 1),
        (20, generate_prose(90, "twin") + shared_line.lower(), "de", "b", 1),
        (20, generate_prose(70, "same id") + shared_line, "en", "b", 1),
        (-5, generate_prose(60, "negative") + shared_line, "xx", None, 1),
        (
            2**62 + 1,
            generate_prose(400_000, "long") + shared_line + shared_line,
            "en",
            "c",
            1,
        ),
    ]
    article = f"<article><p>{generate_prose(30, 'page')}</p></article>"
    pages = [
        (None, None, None),
        (1, "", ""),
        (2, "HTTP://WWW.Example.ORG/es/1?q#f", article),
        (2, "HTTP://WWW.Example.ORG/es/1?q#f", article),
        (
            3,
            "example.org/es/",
            "<div>" * 20_000 + generate_prose(50_000, "deep") + "<a href='",
        ),
    ]
    labels = [
        (None, 1, 1),
        (20, 1, 1),
        (20, 1, 1),
        (3, None, None),
        (4, 1, 0),
        (999, 0, 1),
    ]
    return _write_corpus_tables(
        spark, tmp_path_factory.mktemp("odd_corpus"), documents, pages, labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus_tables(
        spark, tmp_path_factory.mktemp("empty_corpus"), [], [], []
    )


@pytest.fixture(params=["data_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
