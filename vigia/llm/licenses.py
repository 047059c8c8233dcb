"""Find license names, notices and full texts in documents by matching marked-up templates, without a shuffle."""

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.expressions import ColumnOrName, lookup, or_zero
from vigia.llm.batches import Words, to_struct_array, sliced_udf
from vigia.llm.license_templates import TEMPLATES, Template
from vigia.llm.token_automata import TokenAutomaton

# Confidence that a license applies to the document, by match kind.
CONFIDENCE_BY_KIND = {"name": 0.4, "notice": 0.8, "text": 1.0}

_SCAN_SCHEMA = "struct<n_words: bigint, matches: array<struct<label: string, kind: string, start: bigint, end: bigint>>>"


def _scan_licenses(text: ColumnOrName, templates: Sequence[Template]) -> Column:
    automaton = TokenAutomaton([template.markup for template in templates])
    labels = [template.label for template in templates]
    kinds = [template.kind for template in templates]

    def scan(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        raw_matches = automaton.matches(words)
        # A template with an optional prefix also matches without it; keep only the longest match.
        start, end, template_idx = raw_matches[
            np.sort(np.unique(raw_matches[:, 1:], axis=0, return_index=True)[1])
        ].T
        doc_offset = words.bounds[words.text_of(start)]
        label, kind = (
            pa.array(values, pa.string()).take(template_idx)
            for values in (labels, kinds)
        )
        matches = to_struct_array(
            label=label, kind=kind, start=start - doc_offset, end=end - doc_offset
        )
        return to_struct_array(
            n_words=words.counts, matches=words.per_text(start, matches)
        )

    return sliced_udf(_SCAN_SCHEMA, scan)(text)


def distinct_labels(matches: Column) -> Column:
    return F.sort_array(F.array_distinct(matches.label))


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan the entire text of each row of ``documents`` (doc_id, text) for license names, notices and full texts.

    Returns ``doc_id``, ``n_words``, ``matches`` in text order (label, kind, and zero-based start and end word
    offsets, end exclusive), their sorted distinct ``labels``, and ``score``: the highest ``CONFIDENCE_BY_KIND``
    value, or 0 if nothing matches. Overlapping matches from different templates are all kept.

    Null and empty texts have no words. Rows are scanned independently, so duplicate rows and null ids need no
    special handling. Other columns are ignored, and empty input returns no rows.
    """
    scanned = documents.select(
        "doc_id", _scan_licenses("text", templates).alias("scan")
    ).select("doc_id", "scan.*")
    score = or_zero(
        F.array_max(
            F.transform("matches.kind", lambda kind: lookup(kind, CONFIDENCE_BY_KIND))
        )
    )
    return scanned.withColumns(
        {"labels": distinct_labels(F.col("matches")), "score": score}
    )


def drop_licensed(
    documents: DataFrame,
    denylist: Collection[str],
    templates: Sequence[Template] = TEMPLATES,
) -> DataFrame:
    """Drop rows for which ``scan_licenses`` finds a label in ``denylist``, preserving all columns."""
    return documents.filter(
        ~F.exists(
            _scan_licenses("text", templates).matches,
            lambda match: match.label.isin(*denylist),
        )
    )
