"""Extract the main text of web pages by classifying their text blocks with a decision tree.

MLlib trains the tree on labelled pages. It is then compiled to a Spark expression that filters each page's array
of blocks, so extraction needs no shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.expressions import ColumnOrName
from vigia.llm.batches import sliced_udf
from vigia.llm.corpus import null_to_empty
from vigia.llm.html_blocks import FEATURES, extract_text_blocks
from vigia.llm.labelled_pages import generate_labelled_pages
from vigia.session import checkpoint, new_work_dir, create_small_dataframe

TREE_DEPTH = 9
MAX_TRAINING_BLOCKS = 10_000

_MIN_LEAF_SIZE = 3


def page_blocks(html: ColumnOrName) -> Column:
    """Parse a page into an array of blocks, each a struct of its ``text`` and features."""
    block_type = pa.struct(
        [("text", pa.string()), *((name, pa.float64()) for name in FEATURES)]
    )

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(page) for page in pages.fill_null("").to_pylist()],
            pa.list_(block_type),
        )

    return sliced_udf(
        f"array<struct<text: string, {', '.join(f'{name}: double' for name in FEATURES)}>>",
        parse_pages,
    )(html)


@dataclass(frozen=True)
class BlockTree:
    """A decision tree node: a ``feature <= threshold`` split into ``low`` and ``high``, or a leaf predicting ``keep``."""

    keep: bool
    feature: str | None = None
    threshold: float = 0.0
    low: "BlockTree | None" = None
    high: "BlockTree | None" = None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        depth: int = TREE_DEPTH,
        max_blocks: int = MAX_TRAINING_BLOCKS,
    ) -> "BlockTree":
        """Train on ``labelled`` pages (html, text), where ``text`` lists the blocks to keep, one per line.

        At most ``max_blocks`` blocks are sampled by hash. With no training blocks, the tree keeps everything.
        """
        pages = labelled.select(
            F.split(null_to_empty("text"), "\n").alias("wanted"),
            page_blocks("html").alias("blocks"),
        )
        blocks = pages.select("wanted", F.inline_outer("blocks")).filter(
            F.isnotnull("text")
        )
        label = F.array_contains("wanted", F.col("text")).cast("double").alias("label")
        hashed = blocks.select(
            F.xxhash64("text", *FEATURES).alias("draw"), *FEATURES, label
        )
        examples = checkpoint(hashed.orderBy("draw", "label").limit(max_blocks))
        if examples.isEmpty():
            return cls(keep=True)
        classifier = DecisionTreeClassifier(
            impurity="entropy",
            maxDepth=depth,
            minInstancesPerNode=_MIN_LEAF_SIZE,
            maxBins=128,
            seed=0,
        )
        path = new_work_dir(labelled.sparkSession)
        classifier.fit(
            VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
                examples
            )
        ).save(path)
        nodes = {
            node.id: node
            for node in labelled.sparkSession.read.parquet(f"{path}/data").collect()
        }

        def build_subtree(node_id: int) -> "BlockTree":
            node = nodes[node_id]
            if node.leftChild < 0:
                return cls(bool(node.prediction))
            feature = FEATURES[node.split.featureIndex]
            threshold = node.split.leftCategoriesOrThreshold[0]
            return cls(
                bool(node.prediction),
                feature,
                threshold,
                build_subtree(node.leftChild),
                build_subtree(node.rightChild),
            )

        return build_subtree(0)

    @classmethod
    def default(cls, spark: SparkSession) -> "BlockTree":
        """Train the default tree on the library's synthetic labelled pages."""
        return cls.fit(
            create_small_dataframe(
                spark, generate_labelled_pages(), "html string, text string"
            )
        )

    def keeps(self, block: Column) -> Column:
        if self.feature is None:
            return F.lit(self.keep)
        return F.when(
            block[self.feature] <= self.threshold, self.low.keeps(block)
        ).otherwise(self.high.keeps(block))


def extract_main_text(html: ColumnOrName, tree: BlockTree) -> Column:
    """Return the text of the blocks that ``tree`` keeps, in document order, one per line.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses to one space. A null
    or empty page, or one without an article, returns an empty string. Malformed markup is parsed on a best-effort
    basis, with no length or depth limit. Pages are processed independently, and repeated blocks are not deduplicated.
    """
    return F.array_join(
        F.filter(page_blocks(html), lambda block: tree.keeps(block)).text, "\n"
    )
