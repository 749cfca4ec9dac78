"""Occupation taxonomy learned from free-text titles and duties, with no predefined vocabulary.

1. Correct spelling: replace a rare word with a much more frequent one that is a single edit away.
2. Remove qualifiers: words that are optional in the titles of several occupations, such as a grade
   or rank. Secondary segments delimited by brackets or commas are removed too.
3. Use the remaining phrase as the title's core, unless it contains a much more frequent core.
4. Group cores that share distinctive duty terms into duty families. Cores with nearly identical
   duties are synonyms and take the most frequent name, unless their whole field has those duties.

Steps 1 and 3 skip merges when duties conflict. Thresholds use vacancy ratios and distinct title
counts, so replicating the input does not change the result. All steps operate on distinct titles
and words of any length, and compare them only through shared join keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import UNKNOWN
from hirescope.models.duties import Duties, tokenize_words, compute_cosine_similarities
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.operators.cards import union_by_name
from hirescope.operators.graph import find_forest_roots
from hirescope.operators.latest import latest_per_key
from hirescope.operators.lookups import skew_aware_join
from hirescope.operators.ranking import top_per_group, top_with_share
from hirescope.sources.scratch import materialize

# Latin homoglyphs and the Cyrillic letters they map to.
LATIN_LOOKALIKES = "aceopxyk"
CYRILLIC_ORIGINALS = "асеорхук"

# Shorter words are too often one edit away from an unrelated word.
MIN_CORRECTED_LENGTH = 6
# Minimum frequency ratio of a correction to the word it replaces.
MIN_CORRECTION_RATIO = 10
# Minimum number of distinct base titles a word must modify to count as a qualifier.
MIN_DECORATED_TITLES = 3
# A phrase this many times rarer than a core that it contains may be a variant of that core.
VARIANT_RATIO = 20

# Number of top-weighted duty terms per core used to find candidate matches.
SEARCH_TERMS = 12
# Minimum cosine similarity between duty profiles for cores to share a family or be synonyms.
FAMILY_SIMILARITY, SYNONYM_SIMILARITY = 0.5, 0.95
# At or above this cosine similarity to its field's profile, a core's duties count as generic.
FIELD_SIMILARITY = 0.9


def learn_taxonomy(vacancies: DataFrame) -> DataFrame:
    """Return each distinct `title` with its `occupation`, `duty_family` and vacancy count.

    `vacancies` must have `title` and `duty` columns and may have a broader `field` category.
    It is scanned twice, so callers should materialize it first.
    """
    if "field" not in vacancies.columns:
        vacancies = vacancies.withColumn("field", F.lit(None).cast("string"))
    # Titles are exploded into words, so key them by hash to avoid copying long titles to each row.
    vacancies = vacancies.filter(F.trim("title") != "").withColumn(
        "title_id", F.md5("title")
    )
    title_counts = materialize(
        vacancies.groupBy("title", "title_id").agg(F.count("*").alias("vacancy_count"))
    )
    duties = Duties.of(vacancies)
    words = materialize(
        _correct_spelling(materialize(_tokenize_titles(title_counts)), duties)
    )
    tagged_words = skew_aware_join(
        words, materialize(_find_qualifiers(words)), "word", "left"
    )
    cores = _find_core_phrases(materialize(_extract_main_phrases(tagged_words)), duties)
    titles = materialize(
        title_counts.join(cores, "title_id", "left").fillna(UNKNOWN, "core")
    )
    links = materialize(
        _link_by_duty_similarity(titles.filter(F.col("core") != UNKNOWN), duties)
    )
    for name, edges in (
        ("occupation", links.filter("is_synonym")),
        ("duty_family", links),
    ):
        roots = find_forest_roots(edges).selectExpr("node as core", f"root as {name}")
        titles = titles.join(broadcast_if_small(roots), "core", "left")
        titles = titles.withColumn(name, F.coalesce(name, "core"))
    return titles.select("title", "occupation", "duty_family", "vacancy_count")


def rank_occupations(
    vacancies: DataFrame, taxonomy: DataFrame, top_n: int
) -> DataFrame:
    """Return the top occupations by active vacancies, with their distinct title counts."""
    title_counts = vacancies.groupBy("title").agg(
        F.count_if("is_active").alias("active_vacancies"), F.lit(1).alias("titles")
    )
    measures = ["active_vacancies", "titles"]
    return top_with_share(
        title_counts.join(taxonomy, "title"), ["occupation"], measures, top_n
    )


def _tokenize_titles(titles: DataFrame) -> DataFrame:
    """Explode titles into words with their punctuation-delimited `segment` and index (`place`)."""
    word = F.col("word")
    cyrillic = F.translate(word, LATIN_LOOKALIKES, CYRILLIC_ORIGINALS)
    is_cyrillic_word = word.rlike(r"\p{IsCyrillic}") & ~cyrillic.rlike("[a-z]")
    return (
        titles.select(
            "*", F.posexplode(F.split("title", r"[(),;/|]")).alias("segment", "text")
        )
        .select("*", F.posexplode(tokenize_words(F.col("text"))).alias("place", "word"))
        .withColumn("word", F.when(is_cyrillic_word, cyrillic).otherwise(word))
        .drop("title", "text")
    )


def _correct_spelling(words: DataFrame, duties: Duties) -> DataFrame:
    """Correct misspelled title words using symmetric delete matching.

    Words one edit apart match after deleting at most one letter from each. Only the most frequent
    word per deletion variant is a candidate, which avoids pairwise comparisons.
    """
    word, frequency = F.col("word"), F.col("uses")
    vocabulary = (
        words.filter(F.length(word) >= MIN_CORRECTED_LENGTH - 1)
        .groupBy(word)
        .agg(F.sum("vacancy_count").alias("uses"))
        .withColumn("id", F.xxhash64(word))
    )
    variants = materialize(_hash_deletion_variants(vocabulary))
    top_word_per_variant = (
        variants.filter(F.col("length") >= MIN_CORRECTED_LENGTH)
        .groupBy("form")
        .agg(F.max(F.struct(frequency, "id")).alias("nominee"))
    )
    candidates = (
        variants.join(top_word_per_variant, "form")
        .filter(F.col("nominee.uses") >= frequency * MIN_CORRECTION_RATIO)
        .groupBy("id")
        .agg(F.max("nominee")["id"].alias("target_id"))
        .join(vocabulary, "id")
        .join(vocabulary.selectExpr("id as target_id", "word as target"), "target_id")
    )
    corrections = duties.without_conflicts(candidates, "word", words)
    corrected = skew_aware_join(words, corrections, "word", "left")
    return corrected.withColumn("word", F.coalesce("target", word)).drop("target")


def _hash_deletion_variants(vocabulary: DataFrame) -> DataFrame:
    """Return hashes (`form`) of each word and its single-letter deletions, keyed by word `id`.

    Each hash is the XOR of the (letter, position) hashes, so a prefix and a suffix XOR yield all
    variants at a cost linear in word length. Deleting an appended space yields the original word.
    """

    def running_xor(shift: int, order: Column) -> Column:
        window = (
            Window.partitionBy("id")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        letter_hash = F.when(
            F.col("letter") != " ", F.xxhash64("letter", F.col("place") - shift)
        )
        return F.zeroifnull(F.bit_xor(letter_hash).over(window))

    letters = F.posexplode(F.split(F.concat("word", F.lit(" ")), "")).alias(
        "place", "letter"
    )
    variant_hash = running_xor(0, F.asc("place")).bitwiseXOR(
        running_xor(1, F.desc("place"))
    )
    words = vocabulary.select("id", "uses", F.length("word").alias("length"), "word")
    return words.select("*", letters).select(
        "id", "uses", "length", variant_hash.alias("form")
    )


def _find_qualifiers(words: DataFrame) -> DataFrame:
    """Find words that modify several base titles, flagging standalone titles with `is_title`.

    A base title is one that does not extend another title. A word that only appears with one
    occupation, across any number of grades, is therefore a specialization rather than a qualifier.
    """
    # Hash a phrase as the XOR of its word hashes, so removing a word takes a single XOR.
    word_hash = F.xxhash64("word")

    def hash_phrases(*group_cols: str) -> DataFrame:
        return words.groupBy(*group_cols).agg(
            F.bit_xor(word_hash).alias("code"), F.collect_set("word").alias("words")
        )

    titles = hash_phrases("title_id")
    title_hashes = materialize(
        titles.selectExpr("code as rest", "true as is_title").distinct()
    )
    modifiers = materialize(
        union_by_name(titles, hash_phrases("title_id", "segment"))
        .select("code", F.explode("words").alias("word"))
        .withColumn("rest", F.col("code").bitwiseXOR(word_hash))
        .filter(F.col("rest") != 0)
        .distinct()
        .join(title_hashes, "rest", "left_semi")
    )
    return (
        modifiers.join(modifiers.selectExpr("code as rest"), "rest", "left_anti")
        .groupBy("word")
        .count()
        .filter(F.col("count") >= MIN_DECORATED_TITLES)
        .join(title_hashes, word_hash == F.col("rest"), "left")
        .select("word", F.col("is_title").isNotNull().alias("is_title"))
    )


def _extract_main_phrases(words: DataFrame) -> DataFrame:
    """Extract each title's non-qualifier `words` from the first segment that has any.

    Titles made up entirely of qualifiers keep those that are standalone titles, such as "trainee".
    """
    rank = F.struct(
        F.col("is_title").isNotNull().alias("is_qualifier"), "segment"
    ).alias("rank")
    sorted_words = F.sort_array(F.collect_list(F.struct(rank, "place", "word")))
    top_ranked = F.filter("all", lambda entry: entry["rank"] == F.col("all")[0]["rank"])
    return (
        words.filter("is_title is not false")
        .groupBy("title_id", "vacancy_count")
        .agg(sorted_words.alias("all"))
        .select("title_id", "vacancy_count", top_ranked["word"].alias("words"))
    )


def _find_core_phrases(titles: DataFrame, duties: Duties) -> DataFrame:
    """Find each title's `core`: its longest much more frequent subphrase, else its full phrase."""
    titles = titles.withColumn("phrase", F.array_join("words", " "))
    phrases = titles.groupBy("phrase", "words").agg(
        F.sum("vacancy_count").alias("uses")
    )
    # Rarer phrases cannot reach the required frequency ratio, so filter them out early.
    frequent_phrases = materialize(
        phrases.filter(F.col("uses") >= VARIANT_RATIO).selectExpr(
            "xxhash64(phrase) as part",
            "phrase as target",
            "size(words) as length",
            "uses as more",
        )
    )
    length = F.col("length")
    ngram_hashes = F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda start: F.xxhash64(F.array_join(F.slice("words", start, length), " ")),
    )
    candidates = (
        phrases.withColumn(
            "lengths", frequent_phrases.select(F.collect_set(length)).scalar()
        )
        .withColumn("length", F.explode("lengths"))
        .filter(length < F.size("words"))
        .select(
            "phrase",
            "uses",
            F.posexplode(F.array_distinct(ngram_hashes)).alias("place", "part"),
        )
        .join(broadcast_if_small(frequent_phrases), "part")
        .filter(F.col("uses") * VARIANT_RATIO <= F.col("more"))
        .groupBy("phrase")
        .agg(F.max_by("target", F.struct(length, -F.col("place"))).alias("target"))
    )
    variants = duties.without_conflicts(candidates, "phrase", titles)
    core = F.coalesce("target", "phrase").alias("core")
    return titles.join(broadcast_if_small(variants), "phrase", "left").select(
        "title_id", core
    )


def _link_by_duty_similarity(titles: DataFrame, duties: Duties) -> DataFrame:
    """Link cores (`node`) to a more frequent `parent` with similar duties and flag `is_synonym`.

    Each core is compared with the most frequent core for each of its top-weighted terms and linked
    to the most similar one. Edges always point to a more frequent core, so they form a forest.
    """
    profiles = duties.profiles("core", titles)
    core = F.col("core").alias("unit")
    core_counts = titles.groupBy(core).agg(F.sum("vacancy_count").alias("vacancies"))
    top_terms = materialize(
        top_per_group(
            profiles.filter("weight > 0"), ["unit"], "weight", "term", SEARCH_TERMS
        )
    )
    most_frequent_core = F.max(F.struct("vacancies", "unit"))["unit"].alias("target")
    term_targets = (
        top_terms.join(core_counts, "unit").groupBy("term").agg(most_frequent_core)
    )
    pairs = (
        skew_aware_join(top_terms, term_targets, "term")
        .select("unit", "target")
        .filter("unit != target")
    )
    similarities = compute_cosine_similarities(pairs.distinct(), profiles, profiles)
    related_pairs = similarities.filter(F.col("similarity") >= FAMILY_SIMILARITY)

    main_fields = (
        duties.usage.filter("term = '' and field is not null")
        .join(titles, "title_id")
        .groupBy(core, "field")
        .agg(F.sum("count").alias("vacancies"))
        .groupBy("unit")
        .agg(F.max(F.struct("vacancies", "field"))["field"].alias("target"))
    )
    field_similarities = compute_cosine_similarities(
        main_fields, profiles, duties.profiles("field")
    )
    differs_from_field = F.zeroifnull("field_similarity") < FIELD_SIMILARITY
    return (
        latest_per_key(related_pairs, ["unit"], ["similarity", "target"])
        .join(
            field_similarities.selectExpr("unit", "similarity as field_similarity"),
            "unit",
            "left",
        )
        .select(
            F.col("unit").alias("node"),
            F.col("target").alias("parent"),
            ((F.col("similarity") >= SYNONYM_SIMILARITY) & differs_from_field).alias(
                "is_synonym"
            ),
        )
    )
