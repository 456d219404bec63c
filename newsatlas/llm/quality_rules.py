"""Judge text quality by how far a document's make-up is from that of its language.

Two histograms describe a text: kinds of characters, and common words. Their Jensen-Shannon
distances to the sums over all documents of the language tell prose from tables, code, word
lists and text in another language. How far common words stray by chance depends on the
language and on a text's length, so that limit comes from the documents themselves. Short
texts have rough histograms and are not judged so.
Plain counts of repetition and length come first. All work is done in SQL expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsatlas.llm.common import stored

#: Very common words of English, French, German and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is", "that",
    "de", "la", "le", "et", "les", "des", "un",
    "der", "die", "und", "den", "von", "zu", "das",
    "que", "el", "en", "y", "los", "del", "se",
]

SPACE = r"[\x20\x09-\x0D]+"

#: Characters that are counted apart; all others of a word are letters, as a rule.
SIGNS = {"upper": "[A-Z]", "digit": "[0-9]", "mark": r"[.,;:!?'\x22()-]", "symbol": r"[#*$%&|<>=+/\\_{}\[\]@^~`]"}

#: Least words for a fair histogram, and the largest distance of signs that prose shows.
LEAST_WORDS = 50
MOST_SIGN_DISTANCE = 0.25

#: Standard deviations above the median from which a distance of common words is odd, and
#: how many different distances it takes to tell.
MOST_WORD_DEVIATIONS = 3
LEAST_DISTANCES = 10

#: Rows up to which a table about languages is sent to every task. There are fewer languages,
#: but the column could hold anything.
FEW_LANGUAGE_ROWS = 20_000


def repeated_words(hashes: str, ordered: str) -> Column:
    """Words in windows that occur twice or more; ``ordered`` holds the windows by hash, then place."""
    again = F.filter(
        ordered, lambda x, k: F.coalesce(F.get(ordered, k - 1)["hash"] == x["hash"], F.lit(False)) | F.coalesce(F.get(ordered, k + 1)["hash"] == x["hash"], F.lit(False))
    )
    places = F.array_sort(F.transform(again, lambda x: x["place"]))
    # Each window covers three words, less those that the next one covers too.
    return F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last")),
        lambda total, place: F.struct((total["words"] + F.least(F.lit(3), place - total["last"])).alias("words"), place.alias("last")),
        lambda total: total["words"],
    )


def occurrences(common_word: str) -> Column:
    """How often one of the common words is in a text."""
    return F.size(F.filter("common", lambda word: word == common_word))


def measures(docs: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    """Counts and histograms of every text."""
    written = COMMON_WORDS + [word.capitalize() for word in COMMON_WORDS]
    df = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    df = df.withColumns({
        "words": F.filter(F.split("text", SPACE), lambda word: word != ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    window = F.transform("words", lambda word, k: F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2)))
    df = df.withColumn("hashes", F.slice(window, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    # Most texts repeat no window; only the others are sorted.
    windows = F.transform("hashes", lambda h, k: F.struct(h.alias("hash"), k.alias("place")))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    df = df.withColumn("ordered", F.when(repeats, F.array_sort(windows)).otherwise(F.array().cast("array<struct<hash:long,place:int>>")))
    df = df.withColumn("common", F.transform(F.filter("words", lambda word: word.isin(written)), lambda word: F.lower(word)))
    signs = [F.regexp_count("text", F.lit(pattern)) for pattern in SIGNS.values()]
    word_chars = F.length(F.array_join("words", ""))
    beyond_ascii = F.octet_length("text") - F.length("text")
    return df.select(
        "key",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("hashes", "ordered").alias("n_repeat_words"),
        F.array(word_chars, F.length("text") - word_chars, beyond_ascii, *signs).cast("array<double>").alias("signs"),
        F.array(*map(occurrences, COMMON_WORDS), F.size("words") - F.size("common"))
        .cast("array<double>")
        .alias("spread"),
    )


def distance(own: str, reference: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms; null if one is missing or empty."""
    total = lambda name: F.aggregate(name, F.lit(0.0), lambda a, b: a + b)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def gain(p, q):
        return part(p, (p + q) / 2) + part(q, (p + q) / 2)

    sizes = total(own), total(reference)
    pairs = F.zip_with(own, reference, lambda p, q: gain(p / sizes[0], q / sizes[1]))
    divergence = F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b) / 2
    return F.when((sizes[0] > 0) & (sizes[1] > 0), F.sqrt(F.greatest(divergence, F.lit(0.0))))


def word_limits(df: DataFrame) -> DataFrame:
    """The largest usual ``word_distance`` for each ``lang`` and length ``band``.

    Quartiles give the deviation, so odd texts hardly move it, and copies count once. Longer
    texts stray less: a shorter band's limit holds for them too, if theirs is higher or if
    they are too few. The limit is null where shorter texts are too few as well.
    """
    distances = df.where("not base_failed and word_distance is not null").select("lang", "band", "word_distance").distinct()
    quartiles = distances.groupBy("lang", "band").agg(
        F.percentile_approx("word_distance", [0.25, 0.5, 0.75]).alias("q"), F.count("*").alias("distances")
    )
    # The quartiles of a normal distribution are 1.349 standard deviations apart.
    usual = F.col("q")[1] + MOST_WORD_DEVIATIONS * (F.col("q")[2] - F.col("q")[0]) / 1.349
    shorter = Window.partitionBy("lang").orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return quartiles.select("lang", "band", F.min(F.when(F.col("distances") >= LEAST_DISTANCES, usual)).over(shorter).alias("word_limit"))


def join_languages(df: DataFrame, about: DataFrame, on: list[str], name: str) -> DataFrame:
    """Left join a small table about languages.

    Half of all documents can be in one language, so they are not shuffled by it unless the
    table is too large to be sent to every task.
    """
    about = stored(about, name)
    return df.join(F.broadcast(about) if about.count() <= FEW_LANGUAGE_ROWS else about, on, "left")


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every whole text.

    Words are what white space parts. ``n_dup_lines`` counts lines with a word that equal an
    earlier one, and ``n_repeat_words`` the words in three-word windows that occur again.
    ``base_failed``: under 50 words, or over half of the words repeated. The others are
    rejected if their signs are further from their language's than prose shows, or their
    common words further than is usual for texts of that language and length; texts without a
    language are not compared. Null texts count as empty. Repeated rows are judged
    each for itself; other columns are left out.
    """
    measured = stored(measures(docs, key, text, lang), "text-measures")
    sums = {name: [F.sum(F.col(name)[k]) for k in range(size)] for name, size in (("signs", len(SIGNS) + 3), ("spread", len(COMMON_WORDS) + 1))}
    references = measured.where("lang is not null").groupBy("lang").agg(
        F.array(*sums["signs"]).alias("lang_signs"), F.array(*sums["spread"]).alias("lang_spread")
    )
    df = join_languages(measured, references, ["lang"], "language-histograms").withColumns({
        "sign_distance": distance("signs", "lang_signs"),
        "word_distance": distance("spread", "lang_spread"),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        # Each band's texts are up to twice as long as those of the one before.
        "band": F.floor(F.log2(F.greatest("n_words", F.lit(1)) / LEAST_WORDS)),
    })
    # Both the limits and the verdicts need the distances.
    df = stored(df.drop("signs", "spread", "lang_signs", "lang_spread"), "text-distances")
    df = join_languages(df, word_limits(df), ["lang", "band"], "word-limits")
    odd = (F.col("n_words") >= LEAST_WORDS) & (
        (F.coalesce("sign_distance", F.lit(0.0)) > MOST_SIGN_DISTANCE) | F.coalesce(F.col("word_distance") > F.col("word_limit"), F.lit(False))
    )
    return df.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~odd).alias("kept"), "sign_distance", "word_distance",
    )
