"""Secret scanning with a random forest that removes false positives.

A broad pattern proposes candidates: long runs of the characters that keys and
tokens are made of. Each is described by its length, how its characters follow
each other, how much of it ordinary words cover, whether it lies in a path or an
address, and the words beside it. A random forest trained on labelled findings
decides. All of it is DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from marquee.llm.arrow_text import id_and_text

#: ``=`` ends a name; only where no value follows is it the padding of a key.
_PADDING_ENDS = r"(?!\.?[A-Za-z0-9_+/=-])"
#: A candidate: a whole run of 16 or more key characters, padding included, with a digit among them.
CANDIDATE = (r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]*+[0-9])(?:[A-Za-z0-9_+/.-]{16,}+(?:={1,2}+" + _PADDING_ENDS + ")?+"
             r"|[A-Za-z0-9_+/.-]{15}+={1,2}+" + _PADDING_ENDS + "|[A-Za-z0-9_+/.-]{14}+==" + _PADDING_ENDS + ")")
#: What stands between a name and its value, if the name is itself long enough for a candidate.
_ASSIGNS = r"""^["'\]]*\s*[:=]"""
#: Words that name a secret when they stand before it, and words that name something harmless.
SECRET_WORDS = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|private.?key|credential|bearer|auth)"
HARMLESS_WORDS = r"(?i)(checksum|digest|sha-?\d*\b|md5|commit|revision|etag|uuid|build|example|path|file|version|hash)"
#: Syllables of ordinary text in the languages of most corpora; what they cover is hardly random.
COMMON_PARTS = r"(?i)(tion|ment|ing|the|and|ent|ion|ter|ver|sch|ein|est|que|con|par|les|der|ado|ara|ith|ous|ate|ers|ali|com)"

FEATURES = ["length", "digits", "uppers", "hex", "switches", "repeats", "distinct", "dictionary", "dots", "slashes", "in_path",
            "assigned", "quoted", "secret_word", "harmless_word"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, before, candidate, after) of every candidate in every text, repeated ones included."""
    docs = id_and_text(docs, id_col, text_col)
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike(CANDIDATE))
    # What lies between the candidates of a line holds their neighbouring words.
    found = lines.select("doc_id", F.split("line", CANDIDATE).alias("between"),
                         F.regexp_extract_all("line", F.lit(f"({CANDIDATE})"), F.lit(1)).alias("keys"))

    def in_context(key: F.Column, number: F.Column) -> F.Column:
        between = F.get("between", number)
        name = F.when(between.rlike(_ASSIGNS), F.get("keys", number - 1))
        return F.struct(F.right(F.concat(F.coalesce(name, F.lit("")), between), F.lit(32)).alias("before"), key.alias("candidate"),
                        F.left(F.get("between", number + 1), F.lit(16)).alias("after"))

    return found.select("doc_id", F.inline(F.transform("keys", in_context)))


def described(found: DataFrame) -> DataFrame:
    """``found`` with one column of numbers for each of ``FEATURES``."""
    c, before = F.col("candidate"), F.col("before")
    size = F.length(c).cast("double")

    def share(pattern: str) -> F.Column:
        return (size - F.length(F.regexp_replace(c, pattern, ""))) / size

    # Each character by its class; where the class changes, a character of random text is likely.
    classes = F.translate(c, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a" * 26 + "A" * 26 + "0" * 10)
    runs = F.length(F.regexp_replace(classes, r"(.)\1+", "$1"))
    values = {
        "length": size, "digits": share("[0-9]"), "uppers": share("[A-Z]"), "hex": share("[0-9a-fA-F]"), "switches": runs / size,
        "repeats": 1 - F.length(F.regexp_replace(c, r"(.)\1+", "$1")) / size,
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / F.least(size, F.lit(64.0)), "dictionary": share(COMMON_PARTS),
        "dots": share(r"\."), "slashes": share("/"), "in_path": F.concat(before, c).rlike(r"(https?:/|/\w+/\w|\.\w{1,4}$)"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"), "quoted": before.rlike("[\"'`]$"),
        "secret_word": before.rlike(SECRET_WORDS), "harmless_word": before.rlike(HARMLESS_WORDS),
    }
    return found.withColumns({f"f_{name}": F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in values.items()})


def train_filter(findings: DataFrame, max_rows: int = 200_000, trees: int = 40, depth: int = 8) -> PipelineModel:
    """Fit the forest on labelled findings: before, candidate, after and label (1 for a real secret).

    Rows without a candidate or label are left out. Beyond ``max_rows`` the
    forest learns from a random sample of about that size.
    """
    rows = described(findings.where("candidate IS NOT NULL AND label IS NOT NULL")
                     .withColumn("before", F.coalesce("before", F.lit("")))).withColumn("label", F.col("label").cast("double"))
    count = rows.count()
    if count > max_rows:
        rows = rows.sample(max_rows / count, seed=5)
    names = [f"f_{n}" for n in FEATURES]
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel, threshold: float = 0.5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id, secret, before and probability of every candidate that the forest takes for a secret.

    A secret that occurs twice in a text gives two rows. Null texts have none;
    rows that repeat an id are all searched; other columns are ignored.
    """
    scored = model.transform(described(candidates(docs, id_col, text_col)))
    probability = vector_to_array("probability")[1]
    return (scored.select("doc_id", F.col("candidate").alias("secret"), "before", probability.alias("probability"))
            .where(F.col("probability") >= threshold))
