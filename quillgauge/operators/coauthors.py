"""Co-author graph analysis. Two distinct authors share an edge if any catalogue row lists both."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_xor,
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from quillgauge.functions.basics import once
from quillgauge.functions.lists import list_names
from quillgauge.functions.scores import exact, label_counts, sentiment_label, mean_score
from quillgauge.operators.catalogue import get_distinct_authors
from quillgauge.operators.graphs import connected_components
from quillgauge.operators.linear import solve_conjugate_gradient
from quillgauge.operators.relational import shuffle_join, skew_join, union_all
from quillgauge.sources.storage import (
    checkpoint,
    materialize,
    save,
    create_scratch_folder,
)

DAMPING = 0.85
# Teams with more cohorts than this are never expanded into pairwise edges.
LARGE_TEAM = 500
# Propagated scores within this distance of 0 are labelled neutral.
NEUTRAL_MARGIN = 1e-9


def team_key(names_column: str) -> Column:
    """Hash an array of distinct names into an order-independent key.

    Normalized names contain no line breaks, so joining them with a newline is unambiguous.
    """
    return unhex(sha2(array_join(sort_array(names_column), "\n"), 256))


def get_team_members(books: DataFrame) -> DataFrame:
    """Return one row per `team` and `author`, where a team is a distinct set of two or more co-authors."""
    author_lists = books.select(
        once(array_distinct(list_names("authors"))).alias("names")
    )
    teams = author_lists.where(F.size("names") > 1).select(
        team_key("names").alias("team"), "names"
    )
    return teams.select("team", explode("names").alias("author")).distinct()


def assign_cohorts(members: DataFrame) -> DataFrame:
    """Return each `author` with their `cohort` and `n_teams`. Authors in exactly the same teams share a cohort."""
    return members.groupBy("author").agg(
        _team_set_key().alias("cohort"), F.count("*").alias("n_teams")
    )


def _team_set_key() -> Column:
    """Aggregate a set of teams into a 128-bit hash key without collecting the set."""
    return concat_ws(" ", *(bit_xor(xxhash64(lit(seed), "team")) for seed in (0, 1)))


def _with_surrogate_keys(df: DataFrame, key: str) -> DataFrame:
    """Replace `key` with a numeric surrogate key, which is cheaper to shuffle in each iteration, and materialize."""
    df = materialize(df)
    key_mapping = materialize(
        df.select(key).distinct().withColumn("number", monotonically_increasing_id())
    )
    return materialize(
        shuffle_join(df, key_mapping, key)
        .withColumn(key, col("number"))
        .select(*df.columns)
    )


def _select_primary_teams(members: DataFrame) -> DataFrame:
    """Return (`cohort`, `team`) pairs for each cohort's largest team and all its teams larger than `LARGE_TEAM`."""
    largest = (
        members.groupBy("cohort")
        .agg(F.max(struct("size", "team")).alias("top"))
        .select("cohort", "top.*")
    )
    is_large = col("size") > LARGE_TEAM
    return union_all([largest.where(~is_large), members.where(is_large)]).select(
        "cohort", "team"
    )


@dataclass(frozen=True)
class CoauthorGraph:
    """A compressed graph for summing over each author's distinct co-authors without enumerating author pairs.

    Authors in a cohort have the same co-authors apart from themselves, so they collapse into one node. An anthology
    with a million authors who share no other book is a single row. A cohort's *home* is its set of primary teams: its
    largest team plus all its teams larger than `LARGE_TEAM`. Neighbours within a home (`residents`) are summed once
    for all cohorts with that home. Only the remaining neighbours are stored as explicit edges (`links`), at most
    `LARGE_TEAM` per cohort and team.

    All these tables grow with the catalogue and are joined in every iteration, so none of them is broadcast.
    """

    authors: DataFrame
    homes: DataFrame
    residents: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, books: DataFrame, wanted: DataFrame | None = None) -> CoauthorGraph:
        """Build the full graph, or only the subgraph needed to compute sums for the `wanted` authors."""
        team_authors = materialize(get_team_members(books))
        authors = _with_surrogate_keys(
            assign_cohorts(team_authors).drop("n_teams"), "cohort"
        )
        members = (
            shuffle_join(team_authors, authors, "author")
            .select("team", "cohort")
            .distinct()
        )
        members = materialize(
            shuffle_join(
                members, members.groupBy("team").agg(F.count("*").alias("size")), "team"
            )
        )
        target_authors = (
            authors if wanted is None else shuffle_join(authors, wanted, "author")
        )
        primary_teams = _select_primary_teams(
            shuffle_join(members, target_authors.select("cohort").distinct(), "cohort")
        )
        homes = _with_surrogate_keys(
            primary_teams.groupBy("cohort").agg(_team_set_key().alias("home")), "home"
        )
        home_teams = (
            shuffle_join(primary_teams, homes, "cohort")
            .select("home", "team")
            .distinct()
        )
        neighbours = members.select("team", col("cohort").alias("neighbour"))
        home_neighbours = materialize(
            shuffle_join(neighbours, home_teams, "team")
            .select("home", "neighbour")
            .distinct()
        )

        secondary_teams = shuffle_join(
            shuffle_join(members, primary_teams, ["cohort", "team"], "left_anti"),
            homes,
            "cohort",
        )
        edges = shuffle_join(
            shuffle_join(secondary_teams, neighbours, "team"),
            home_neighbours,
            ["home", "neighbour"],
            "left_anti",
        )
        return cls(
            authors,
            homes,
            home_neighbours,
            materialize(edges.select("cohort", "neighbour").distinct()),
        )

    def terms(self, values: DataFrame) -> DataFrame:
        """Return partial sums that, added up by `cohort`, total each value column over a cohort and its neighbours."""
        neighbour_values = values.withColumnRenamed("cohort", "neighbour")
        by_home = _sum_by_key(
            shuffle_join(self.residents, neighbour_values, "neighbour").drop(
                "neighbour"
            ),
            "home",
        )
        partial_sums = (
            shuffle_join(self.homes, by_home, "home"),
            shuffle_join(self.links, neighbour_values, "neighbour"),
        )
        return union_all(df.select(*values.columns) for df in partial_sums)

    def sums(self, values: DataFrame) -> DataFrame:
        """For each `author`, sum every value column over their co-authors."""
        by_cohort = _sum_by_key(
            shuffle_join(values, self.authors, "author").drop("author"), "cohort"
        )
        inclusive_sums = shuffle_join(
            self.authors, _sum_by_key(self.terms(by_cohort), "cohort"), "cohort"
        ).drop("cohort")
        negated_own_values = values.withColumns(
            {name: -col(name) for name in values.columns if name != "author"}
        )
        return _sum_by_key(inclusive_sums.unionByName(negated_own_values), "author")


def _sum_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in df.columns if name != key)
    )


def coauthor_groups(books: DataFrame, labelled_authors: DataFrame) -> DataFrame:
    """Return each author's connected component with its size and its counts of good and bad authors.

    A component is named after the member whose name sorts first.
    """
    author_lists = books.select(once(list_names("authors")).alias("names")).where(
        F.size("names") > 1
    )
    # Connecting every author to the first in their list gives the same components as connecting all pairs.
    edges = author_lists.select(col("names")[0].alias("a"), "names").select(
        "a", explode("names").alias("b")
    )
    members = checkpoint(
        connected_components(
            labelled_authors.select(col("author").alias("node"), "label"), edges
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"),
        F.count("*").alias("group_size"),
        *label_counts(),
    )
    return skew_join(members, groups, "component").select(
        col("node").alias("author"), "group_name", "group_size", "n_good", "n_bad"
    )


def coauthor_rank(books: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Compute each author's `n_coauthors` and PageRank `centrality`, within a relative `tolerance` of the exact value.

    The PageRank equations are symmetric when expressed in each cohort's total centrality per co-author, so the
    conjugate gradient method solves them in far fewer iterations than power iteration. The inverse matrix is
    non-negative, so a residual below `tolerance` times the right-hand side bounds every author's relative error.
    """
    base_rank = round(1 - DAMPING, 12)
    graph = CoauthorGraph.of(books)
    cohort_sizes = graph.authors.groupBy("cohort").agg(F.count("*").alias("size"))
    degrees = (
        graph.terms(cohort_sizes)
        .groupBy("cohort")
        .agg((F.sum("size") - 1).alias("n_coauthors"))
    )
    nodes = materialize(shuffle_join(cohort_sizes, degrees, "cohort"))
    size = col("size")
    n_coauthors = col("n_coauthors")

    def multiply_off_diagonal(vector: DataFrame) -> DataFrame:
        terms = graph.terms(vector.toDF("cohort", "value")).select(
            "cohort", col("value") * -DAMPING
        )
        return vector.withColumn("value", col("value") * DAMPING).union(terms)

    diagonal = (n_coauthors - DAMPING * (size - 1)) / size
    solution = solve_conjugate_gradient(
        nodes.select("cohort", diagonal, lit(base_rank)).toDF(
            "node", "diagonal", "target"
        ),
        multiply_off_diagonal,
        is_close=F.max(F.abs("residual")) <= tolerance * base_rank,
    )
    solved_nodes = shuffle_join(nodes, solution.toDF("cohort", "solution"), "cohort")
    ranked_authors = shuffle_join(graph.authors, solved_nodes, "cohort").select(
        "author",
        n_coauthors,
        (col("solution") / size * n_coauthors).alias("centrality"),
    )
    all_authors = shuffle_join(
        get_distinct_authors(books), ranked_authors, "author", "left"
    )
    return all_authors.fillna({"n_coauthors": 0, "centrality": base_rank})


def propagate_scores(books: DataFrame, labelled_authors: DataFrame) -> DataFrame:
    """Assign each unreviewed author the mean score of their co-authors who are one hop closer to a reviewed author.

    Scores propagate by breadth-first search, one iteration per hop with no depth limit. A frontier's neighbours
    lie in the previous, current or next frontier, so each iteration reads two frontiers and writes one. `hops` and
    `score` are null for unreachable authors.
    """
    authors = materialize(labelled_authors.select("author", "score", "n_books"))
    unreviewed = authors.where(col("n_books") == 0).select("author")
    graph = CoauthorGraph.of(books, wanted=unreviewed)
    scratch_dir = create_scratch_folder(books.sparkSession, "layers")
    previous_frontier = frontier = authors.where(col("n_books") > 0).select(
        "author", "score"
    )
    for hops in count(1):
        neighbour_sums = graph.sums(
            frontier.select("author", exact("score").alias("total"), lit(1).alias("n"))
        )
        candidates = shuffle_join(
            neighbour_sums.where(col("n") > 0), unreviewed, "author", "left_semi"
        )
        newly_reached = shuffle_join(
            candidates, previous_frontier.union(frontier), "author", "left_anti"
        )
        scored = newly_reached.select("author", mean_score("total", "n").alias("score"))
        previous_frontier = frontier
        frontier = save(scored, f"{scratch_dir}/hops={hops}")
        if frontier.isEmpty():
            break
    propagated = books.sparkSession.read.schema(
        "author string, score double, hops int"
    ).parquet(scratch_dir)
    label = sentiment_label("score", NEUTRAL_MARGIN).alias("label")
    return unreviewed.join(propagated, "author", "left").select(
        "author", "hops", "score", label
    )
