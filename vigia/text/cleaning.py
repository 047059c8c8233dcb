"""Normalise and tokenise incident titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import with_pushdown_barrier
from vigia.functions.strings import to_ascii
from vigia.session import ensure_parallelism
from vigia.sources.tables import read_incidents

# Portuguese and English stop words, plus boilerplate from monitoring alerts.
STOP_WORDS = """
    and com das dos for from nas nos not para por que sem the uma uns umas was were with this that are yes
    alarm problem check application monitoring error message host port time timeout high low free space
    lack processor load backup disk unavailable http https type running grown cpu queue
""".split()

# Prefixes of ticket, asset, team and machine identifiers.
ID_PREFIXES = ("inc", "ic", "team", "vm", "srv", "host", "id")

_WORD = r"[\p{L}\p{N}_]"
_WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
# The first-letter lookahead avoids the more expensive lookbehind at most positions.
_ID_START = f"(?=[{''.join(prefix[0] for prefix in ID_PREFIXES)}])(?<!{_WORD})(?:{'|'.join(ID_PREFIXES)})"
_IDENTIFIER = rf"{_ID_START}[{_WHITESPACE}_-]*\p{{Nd}}+[a-z0-9_-]*{_BOUNDARY}"
# Anchor e-mail matches to the start of a token to keep matching linear in the token length.
_ADDRESS = f"https?://[^{_WHITESPACE}]+|(?<![^{_WHITESPACE}])[^{_WHITESPACE}]+@[^{_WHITESPACE}]+"


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``numero`` and ``descricao_resumida`` for all incidents."""
    return ensure_parallelism(
        read_incidents(spark, data_dir).select("numero", "descricao_resumida")
    )


def with_clean_words(df: DataFrame) -> DataFrame:
    """Add ``words``: the title's tokens in order, without identifiers, addresses, accents or stop words."""
    text = F.col("words")
    may_contain_address = text.contains("@") | text.contains("://")
    tokens = F.filter(
        F.regexp_extract_all(text, F.lit("[a-z]{3,}"), 0),
        lambda word: ~word.isin(STOP_WORDS),
    )
    return (
        df.withColumn(
            "words",
            F.regexp_replace(
                F.lower(F.nvl("descricao_resumida", F.lit(""))), _IDENTIFIER, " "
            ),
        )
        .withColumn(
            "words",
            F.when(
                may_contain_address, F.regexp_replace(text, _ADDRESS, " ")
            ).otherwise(text),
        )
        .withColumn("words", to_ascii(text))
        .withColumn("words", with_pushdown_barrier(tokens))
    )


def description_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise titles so that the same problem on different machines produces the same text.

    Returns one row per incident with the cleaned text (lowercase, accents stripped) and its word count. Identifiers,
    URLs, e-mail addresses, words under three letters and ``STOP_WORDS`` are removed; no stemming is applied.
    """
    cleaned = with_clean_words(read_titles(spark, data_dir))
    return cleaned.select(
        "numero",
        F.array_join("words", " ").alias("texto_limpo"),
        F.size("words").alias("palavras"),
    )
