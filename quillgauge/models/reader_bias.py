"""Title sentiment scores adjusted for per-reader bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.operators.linear import solve_conjugate_gradient
from quillgauge.operators.relational import shuffle_join
from quillgauge.operators.sentiment import titled_reviews, with_hits
from quillgauge.sources.storage import materialize

# Floor for the relative tolerance: adjusted shares closer to 0 get the same absolute precision as this value.
_SMALLEST_SHARE = 1e-6
# Target adjacency list length. Titles or readers with more neighbours are split across several lists.
_LIST_LENGTH = 1000


def compute_adjusted_title_shares(
    reviews: DataFrame,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    penalty: float = 10.0,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Compute each title's `mean_share` of positive hits per review and its bias-corrected `adjusted_share`.

    A review's share is modelled as the overall mean plus a title effect plus a reader effect, fitted by ridge
    regression. The `penalty` shrinks titles and readers with few reviews toward the mean, and anonymous reviews
    get no reader effect. Reviews without hits are excluded.

    The normal equations are diagonally dominant by a margin of at least `penalty`, so the error in any effect is
    at most the maximum absolute residual divided by `penalty`. This bound enforces the relative `tolerance`.
    """
    hits = col("pos") + col("neg")
    # Titles and readers are unknowns in the same linear system, distinguished by a one-letter prefix.
    pairs = materialize(
        with_hits(titled_reviews(reviews), lexicon)
        .where(hits > 0)
        .groupBy(
            concat(lit("t"), "title").alias("title"),
            concat(lit("r"), "user_id").alias("reader"),
        )
        .agg(count("*").alias("n"), F.sum(col("pos") / hits).alias("shares"))
    )
    mean = lit(pairs.agg(F.sum("shares") / F.sum("n")).first()[0]).cast("double")
    endpoints = pairs.select(
        explode(array("title", "reader")).alias("name"), "n", "shares"
    ).where("name IS NOT NULL")
    totals = endpoints.groupBy("name").agg(
        F.sum("n").alias("n"), F.sum("shares").alias("shares")
    )
    # Use numeric ids because the solver shuffles the unknowns on every iteration. Titles get odd ids.
    node_id = monotonically_increasing_id() * 2 + col("name").startswith("t").cast(
        "long"
    )
    nodes = materialize(totals.withColumn("node", node_id))
    adjacency = materialize(_build_adjacency_lists(pairs, nodes))

    def multiply_off_diagonal(vector: DataFrame) -> DataFrame:
        terms = shuffle_join(adjacency, vector, "node").select(
            inline(arrays_zip("partners", "counts")), "value"
        )
        return terms.select(
            col("partners").alias("node"), (col("counts") * col("value")).alias("value")
        )

    is_title = col("node") % 2 == 1
    min_share = greatest(
        F.min(when(is_title, F.abs(mean + col("solution")))), lit(_SMALLEST_SHARE)
    )
    diagonal = col("n") + penalty
    target = col("shares") - mean * col("n")
    effects = solve_conjugate_gradient(
        nodes.select("node", diagonal.alias("diagonal"), target.alias("target")),
        multiply_off_diagonal,
        is_close=F.max(F.abs("residual")) / penalty <= tolerance * min_share,
    )
    return (
        nodes.where(is_title)
        .join(effects, "node")
        .select(
            substr("name", lit(2)).alias("title"),
            col("n").alias("n_reviews"),
            (col("shares") / col("n")).alias("mean_share"),
            (mean + col("solution")).alias("adjusted_share"),
        )
    )


def _build_adjacency_lists(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each `node` with its neighbour ids (`partners`) in the title-reader graph and their review `counts`."""
    for side in ("title", "reader"):
        endpoint = struct("node", ceil(col("n") / _LIST_LENGTH).alias("n_lists")).alias(
            f"{side}_end"
        )
        pairs = shuffle_join(
            pairs, nodes.select(col("name").alias(side), endpoint), side
        )

    def build_edge(src: Column, dst: Column) -> Column:
        bucket = pmod(xxhash64(dst.node), src.n_lists)
        return struct(
            src.node.alias("node"), bucket.alias("list_no"), dst.node.alias("partner")
        )

    title = col("title_end")
    reader = col("reader_end")
    edges = pairs.select(
        inline(array(build_edge(title, reader), build_edge(reader, title))), "n"
    )
    neighbours = sort_array(collect_list(struct("partner", "n"))).alias("listed")
    adjacency = edges.groupBy("node", "list_no").agg(neighbours)
    return adjacency.selectExpr(
        "node", "listed.partner AS partners", "listed.n AS counts"
    )
