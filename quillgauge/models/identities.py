"""Entity resolution for catalogue author credits and author profiles.

1. Names that differ only in case, accents or punctuation share a *name key*. A catalogue name without a
   profile also takes the key of a profile name one edit away, provided the match is one-to-one.
2. Each profile id is a distinct person. A credit is linked directly if exactly one profile has its name key.
3. When several profiles share a key, its credits are clustered by shared title, category or co-author.
   Each cluster is linked to the profile whose biography matches it best.
4. A link is rejected if the author was younger than `MIN_WRITING_AGE` at publication. Unmatched credits
   resolve to one person per name key.

Same-name profiles are never cross-joined with their books. They are joined only on terms unique to one biography.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    length,
    lit,
    ln,
    min_by,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    when,
)

from quillgauge.functions.basics import once
from quillgauge.functions.lists import list_names
from quillgauge.functions.names import normalized_name_key
from quillgauge.functions.text import tidy
from quillgauge.functions.tokens import tokenize
from quillgauge.operators.coauthors import assign_cohorts, team_key, get_team_members
from quillgauge.operators.graphs import connected_components
from quillgauge.operators.matching import named_profiles
from quillgauge.operators.name_variants import find_single_edit_pairs
from quillgauge.operators.relational import skew_join
from quillgauge.sources.storage import materialize

MIN_WRITING_AGE = 10
# In shorter names, a single edit usually indicates a different name rather than a typo.
MIN_LENGTH_FOR_TYPOS = 8


def link_identities(books: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per profile id and per author name in a catalogue row, with its resolved `person_id`.

    `source`, `record_id` and `name` identify the record. `basis` is the match type: profile, exact,
    spelling, typo, biography or unlinked.
    """
    authors = materialize(_prepare_profiles(profiles))
    credits = materialize(
        _with_candidate_profiles(materialize(_prepare_credits(books)), authors)
    )
    biography_matches = _disambiguate_by_biography(
        credits.where(col("n_namesakes") > 1), books, authors
    )
    resolved = credits.join(biography_matches, ["row_id", "name"], "left").withColumn(
        "author_id",
        when(col("n_namesakes") == 1, col("first_id")).otherwise(col("author_id")),
    )
    enriched = skew_join(
        resolved,
        authors.select("author_id", "author_name", "born_year"),
        "author_id",
        "left",
    )

    is_too_young = coalesce(
        col("year") < col("born_year") + MIN_WRITING_AGE, lit(False)
    )
    is_linked = col("author_id").isNotNull() & ~is_too_young
    match_type = (
        when(~is_linked, "unlinked")
        .when(col("n_namesakes") > 1, "biography")
        .when(col("meant").isNotNull(), "typo")
        .when(col("name") == col("author_name"), "exact")
        .otherwise("spelling")
    )
    profile_person_id = concat(lit("profile:"), col("author_id").cast("string"))
    person_id = when(is_linked, profile_person_id).otherwise(
        concat(lit("name:"), "key")
    )
    from_books = enriched.select(lit("books"), "row_id", "name", person_id, match_type)
    from_profiles = authors.select(
        lit("profiles"), "author_id", "author_name", profile_person_id, lit("profile")
    )
    return from_books.union(from_profiles).toDF(
        "source", "record_id", "name", "person_id", "basis"
    )


def _with_candidate_profiles(credits: DataFrame, authors: DataFrame) -> DataFrame:
    """Add the typo-corrected name key (`wanted`), its profile count (`n_namesakes`) and lowest id (`first_id`)."""
    corrected = skew_join(
        credits, _find_typo_corrections(credits, authors), "key", "left"
    )
    profiles_by_key = authors.groupBy(col("key").alias("wanted")).agg(
        count("*").alias("n_namesakes"), F.min("author_id").alias("first_id")
    )
    return skew_join(
        corrected.withColumn("wanted", coalesce("meant", "key")),
        profiles_by_key,
        "wanted",
        "left",
    )


def _prepare_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate named profiles by id and extract their name key, birth year and biography terms."""
    preferred_row = F.max(struct("rating_count", "about", "born", "author_name")).alias(
        "row"
    )
    deduplicated = (
        named_profiles(profiles)
        .groupBy("author_id")
        .agg(preferred_row)
        .select("author_id", "row.*")
    )
    return deduplicated.select(
        "author_id",
        "author_name",
        _name_key("author_name").alias("key"),
        _extract_year("born").alias("born_year"),
        _extract_terms(regexp_replace("about", "<[^>]*+>", " ")).alias("terms"),
    )


def _prepare_credits(books: DataFrame) -> DataFrame:
    """Explode books to one row per distinct author, with the `team` and `clues` (categories, title) for clustering."""
    parsed_books = books.select(
        "row_id",
        _extract_year("published_date").alias("year"),
        array_compact(array_append(list_names("categories"), tidy("title"))).alias(
            "clues"
        ),
        once(array_distinct(list_names("authors"))).alias("names"),
    )
    team = when(size("names") > 1, team_key("names"))
    credits = parsed_books.withColumn("team", team).withColumn("name", explode("names"))
    return credits.select(
        "row_id", "name", _name_key("name").alias("key"), "year", "team", "clues"
    )


def _build_coauthor_links(credits: DataFrame, books: DataFrame) -> DataFrame:
    """Build edges from each credit to its team, and from the team to co-authors who are also in other teams.

    Co-authors in exactly the same teams collapse into one node, so long author lists produce few edges.
    """
    members = materialize(get_team_members(books))
    by_cohort = skew_join(
        members, assign_cohorts(members).where("n_teams > 1"), "author"
    ).groupBy("team", "cohort")
    team_cohorts = by_cohort.agg(
        count("*").alias("n_authors"), F.min("author").alias("author")
    )
    team_credits = credits.where(col("team").isNotNull())
    credit_cohorts = skew_join(
        team_credits.select("team", "name", "wanted").distinct(), team_cohorts, "team"
    )
    team = concat_ws("\n", lit("team"), "wanted", F.hex("team"))
    coauthor = concat_ws("\n", lit("with"), "wanted", "cohort")
    return team_credits.select("node", team).union(
        credit_cohorts.where("n_authors > 1 OR author != name").select(team, coauthor)
    )


def _find_typo_corrections(credits: DataFrame, authors: DataFrame) -> DataFrame:
    """Find one-to-one, single-edit matches between an unmatched catalogue `key` and profile key (`meant`)."""
    credit_keys, profile_keys = (
        df.select("key").distinct() for df in (credits, authors)
    )
    unmatched = credit_keys.join(profile_keys, "key", "left_anti").where(
        length("key") >= MIN_LENGTH_FOR_TYPOS
    )
    pairs = find_single_edit_pairs(
        unmatched,
        "key",
        profile_keys.join(credit_keys, "key", "left_anti").toDF("meant"),
        "meant",
    )
    # A name has a limited number of single-edit variants, which bounds the size of these window partitions.
    n_matches = greatest(
        *(count("*").over(Window.partitionBy(side)) for side in ("key", "meant"))
    )
    return (
        pairs.withColumn("rivals", n_matches).where(col("rivals") == 1).drop("rivals")
    )


def _disambiguate_by_biography(
    credits: DataFrame, books: DataFrame, authors: DataFrame
) -> DataFrame:
    """Return the best-matching `author_id` for each credit whose cluster shares distinctive terms with a biography."""
    nodes = credits.withColumn("node", concat_ws("\n", "row_id", "wanted"))
    attribute_links = nodes.select(
        "node", "wanted", explode("clues").alias("clue")
    ).select(
        col("node").alias("a"),
        concat_ws("\n", lit("clue"), "wanted", "clue").alias("b"),
    )
    links = attribute_links.union(_build_coauthor_links(nodes, books))
    clusters = materialize(
        connected_components(nodes.select("row_id", "name", "wanted", "node"), links)
    )
    book_texts = books.select(
        "row_id", concat_ws(" ", "title", "description", "categories").alias("blurb")
    )
    cluster_terms = clusters.join(book_texts, "row_id").select(
        "component", "wanted", explode(_extract_terms("blurb")).alias("term")
    )
    best_matches = (
        skew_join(
            cluster_terms.distinct(),
            _find_distinctive_terms(authors),
            ["wanted", "term"],
        )
        .groupBy("component", "author_id")
        .agg(F.round(F.sum("rarity"), 9).alias("fit"))
        .groupBy("component")
        .agg(min_by("author_id", struct(-col("fit"), "author_id")).alias("author_id"))
    )
    return skew_join(clusters, best_matches, "component").select(
        "row_id", "name", "author_id"
    )


def _find_distinctive_terms(authors: DataFrame) -> DataFrame:
    """Find rare terms unique to one biography within a name key, with their inverse document frequency (`rarity`)."""
    terms = authors.select(
        "author_id", col("key").alias("wanted"), explode("terms").alias("term")
    )
    n_authors = authors.count()
    rare_terms = (
        terms.groupBy("term").count().where(col("count") <= max(n_authors / 20, 2))
    )
    term_idf = rare_terms.select("term", ln(n_authors / col("count")).alias("rarity"))
    by_key = skew_join(terms, term_idf, "term").groupBy("wanted", "term", "rarity")
    return by_key.agg(
        count("*").alias("n"), F.min("author_id").alias("author_id")
    ).where(col("n") == 1)


def _name_key(name_col: str) -> Column:
    """Return the normalized name key, falling back to the raw name if it has no letters or digits."""
    key = normalized_name_key(name_col)
    return when(key != "", key).otherwise(col(name_col))


def _extract_terms(text: Column | str) -> Column:
    return array_distinct(tokenize(text, "alpha"))


def _extract_year(date_col: str) -> Column:
    return regexp_extract(date_col, r"^\s*(\d{4})(?!\d)", 1).try_cast("int")
