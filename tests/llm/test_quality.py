"""Test the quality rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest
import regex

from reviewdock.llm.plans import quality_verdicts
from reviewdock.llm.quality import (
    QualityThresholds,
    evaluate_quality,
    filter_by_quality,
)
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

FOOTER = "Copyright {} by the Site: all rights reserved, now and ever"


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def line_key(line):
    return re.sub("[0-9]+", "0", regex.sub(r"[^\p{L}\p{M}0-9]", "", line).lower())


def is_long(line):
    words_with_letters = [
        word for word in words_in(line) if regex.search(r"\p{L}", word)
    ]
    return len(words_with_letters) >= 3 or len(line_key(line)) >= 20


def reference_verdicts(docs, thresholds=QualityThresholds()):
    docs = [(doc_id, text or "", host) for doc_id, text, host in docs]
    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    texts_by_long_line = defaultdict(set)
    for _, text, host in docs:
        texts_by_host[host].add(text)
        for line in filter(line_key, text.split("\n")):
            texts_by_line[host, line_key(line)].add(text)
            if is_long(line):
                texts_by_long_line[host, line_key(line)].add(text)
    boilerplate = defaultdict(set)
    for (host, key), texts in texts_by_line.items():
        max_docs = max(
            thresholds.max_line_documents,
            thresholds.max_line_share * len(texts_by_host[host]),
        )
        if (
            len(texts) > max_docs
            or len(texts_by_long_line[host, key]) > thresholds.max_line_documents
        ):
            for text in texts:
                boilerplate[text].add((host, key))
    return evaluate_documents(
        docs, boilerplate | find_exempt_duplicates(docs, boilerplate)
    )


def find_exempt_duplicates(docs, boilerplate):
    verdicts = zip(docs, evaluate_documents(docs, boilerplate))
    depleted_by_text = {
        text: verdict[8] for (_, text, _), verdict in verdicts if not verdict[6]
    }
    net_depleted_counts = Counter()
    for text in depleted_by_text:
        net_depleted_counts.update(
            dict.fromkeys(boilerplate[text], 1 if depleted_by_text[text] else -1)
        )
    body_lines = set(+net_depleted_counts)
    depleted_docs = sort_rows(doc for doc in docs if depleted_by_text.get(doc[1]))
    non_body_lines = {
        text: boilerplate[text] - body_lines for _, text, _ in depleted_docs
    }
    exemptions = {}
    for (_, text, _), verdict in zip(
        depleted_docs, evaluate_documents(depleted_docs, non_body_lines)
    ):
        if verdict[7] and boilerplate[text] & body_lines:
            exemptions[text] = non_body_lines[text]
            body_lines -= boilerplate[text]
    return exemptions


def evaluate_documents(docs, boilerplate):
    for doc_id, text, _ in docs:
        words, lines = words_in(text), text.split("\n")
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
        non_blank_lines = list(filter(words_in, lines))
        boilerplate_keys = {key for _, key in boilerplate[text]}
        removed_indices = [
            i for i, line in enumerate(lines) if line_key(line) in boilerplate_keys
        ]
        n_removed_words = sum(len(words_in(lines[i])) for i in removed_indices)
        failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        depleted = n_removed_words > 0 and (
            2 * n_removed_words > len(words) or len(words) - n_removed_words < 20
        )
        text_metrics = len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))
        repetition_metrics = len(non_blank_lines) - len(set(non_blank_lines)), len(
            repeated_positions
        )
        yield doc_id, *text_metrics, *repetition_metrics, failed, not (
            failed or depleted
        ), depleted, n_removed_words, removed_indices


def make_site_docs(host, first_id, n_docs):
    """Build documents whose footers differ only in case, whitespace and a number."""
    footers = [FOOTER.format(1999), f" {FOOTER.format(7).upper()}\r"]
    doc_ids = range(first_id, first_id + n_docs)
    return [
        (doc_id, f"{generate_text(doc_id)}\n\n{footers[doc_id % 2]}", host)
        for doc_id in doc_ids
    ]


def test_corpus_verdicts_match_reference(spark, recorded_larger):
    docs = read_table_rows(recorded_larger, "documents", "doc_id", "text", "source")
    expected = sort_rows(reference_verdicts(docs))
    assert collect_sorted_rows(quality_verdicts(spark, recorded_larger)) == expected
    assert any(verdict[8] for verdict in expected)


def test_edge_case_and_repetitive_document_verdicts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\n", "--\n"]
    repetitive_docs = [
        (n, "".join(rng.choices(fragments, k=rng.randint(6, 60))), "loop")
        for n in range(200)
    ]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *repetitive_docs,
        *make_site_docs(None, 300, 6),
        *make_site_docs("loop", 400, 10),
    ]
    thresholds = QualityThresholds(max_line_share=0.05)
    verdicts_df = evaluate_quality(make_documents_df(spark, docs), thresholds)
    assert collect_sorted_rows(verdicts_df) == sort_rows(
        reference_verdicts(docs, thresholds)
    )


def test_removes_boilerplate_only_when_repeated_within_a_host(spark):
    duplicates = [
        (doc_id, generate_text(0), "big")
        for doc_id in (50, 51, 52, 53, 54, 55, 55, None)
    ]
    short_doc = (60, f"{generate_text(60, 19)}\n{FOOTER.format(1)}", "big")
    docs = [
        *make_site_docs("big", 10, 5),
        short_doc,
        *make_site_docs("small", 20, 5),
        *duplicates,
        (70, None, "big"),
    ]
    docs.append((71, docs[0][1], "mirror"))
    docs_df = make_documents_df(spark, docs)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    cleaned_docs = [
        (doc_id, f"{generate_text(doc_id)}\n", "big") for doc_id in range(10, 15)
    ]
    cleaned_docs.append((71, cleaned_docs[0][1], "mirror"))
    expected = sort_rows([*cleaned_docs, *make_site_docs("small", 20, 5), *duplicates])
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "source") == expected


def make_skewed_site_docs(n_docs, *footers):
    """Build documents for a single host, appending the nth footer, if any, to the nth document."""
    texts = (
        "\n".join([generate_text(n, 24), *footers[n : n + 1]]) for n in range(n_docs)
    )
    return [(doc_id, text, "hot") for doc_id, text in enumerate(texts)]


def make_near_duplicates(first_id, n_docs, footer):
    """Yield near-duplicates of a five-line text, each with two unique words added to one line."""
    for doc_id in range(first_id, first_id + n_docs):
        lines = [generate_text(first_id + i, 30) for i in range(5)]
        lines[doc_id % 5] += generate_text(doc_id, 3).removeprefix("the")
        yield doc_id, "\n".join([*lines, footer]), "hot"


@pytest.mark.parametrize("size", [1000, 5000])
def test_removes_repeated_long_lines_regardless_of_host_size(spark, size):
    # These lines are synthetic test data.
    removed_lines = [
        "All rights reserved.",
        "本网站所有内容均受版权保护未经书面许可不得转载或复制",
    ] * 6
    retained_lines = ["Only five say this."] * 5 + ["Thank you.", "1 2 3 4"] * 6
    docs = make_skewed_site_docs(
        size, *retained_lines, *removed_lines, *["Read more"] * (size // 100 + 1)
    )
    filtered_df = filter_by_quality(make_documents_df(spark, docs))
    assert collect_sorted_rows(
        filtered_df, "doc_id", "text", "source"
    ) == make_skewed_site_docs(size, *retained_lines)


def test_flags_mostly_boilerplate_documents_as_depleted_on_large_host(spark):
    passage = generate_text(9000, 200)
    articles = [
        (n, f"{generate_text(n, 300)}\n{passage}", "hot") for n in range(2000, 2005)
    ]
    stubs = [
        (n, f"{generate_text(n, 30)}\n{passage}", "hot") for n in range(3000, 3003)
    ]
    verdicts_df = evaluate_quality(
        make_documents_df(spark, [*make_skewed_site_docs(1000), *articles, *stubs])
    )
    assert collect_sorted_rows(verdicts_df.filter("depleted"), "doc_id") == [
        (3000,),
        (3001,),
        (3002,),
    ]


@pytest.mark.parametrize("copies", [9, 300])
def test_retains_representatives_of_each_near_duplicate_group(spark, copies):
    footer = FOOTER.format(1)
    groups = [
        list(make_near_duplicates(first_id, copies, footer))
        for first_id in (2000, 3000)
    ]
    docs = [*make_skewed_site_docs(1000, *[footer] * 1000), *groups[0], *groups[1]]
    docs_df = make_documents_df(spark, docs)
    # The second document is also retained: it is the first to contain the original version of
    # the line that was edited in the first document.
    representatives = [doc for group in groups for doc in group[:2]]
    expected = [
        (doc_id, text.removesuffix(f"\n{footer}"))
        for doc_id, text, _ in representatives
    ]
    assert (
        collect_sorted_rows(
            filter_by_quality(docs_df).filter("doc_id >= 2000"), "doc_id", "text"
        )
        == expected
    )
    assert collect_sorted_rows(evaluate_quality(docs_df)) == sort_rows(
        reference_verdicts(docs)
    )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(filter_by_quality(make_documents_df(spark, []))) == []
