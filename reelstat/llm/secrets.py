"""Secrets in documents: candidates by shape, false positives removed by a random forest.

Long runs of letters, digits and a few signs are candidates, and so is whatever
is assigned to a credential's name. Most are words, identifiers or paths. A random forest that learned from labelled findings tells
them apart by length, by how characters change along the run, by how much of it
a dictionary covers, by path signs, issuers' prefixes and the neighbouring words. Candidates,
features and predictions are DataFrame expressions and Spark's own forest, so
no row passes through Python.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.scratch import Scratch
from reelstat.llm.secret_examples import examples
from reelstat.sources.tables import read_table

MIN_LENGTH = 16
#: About so many labelled findings of each kind are learned from, chosen by hash.
TRAIN_FINDINGS = 20_000
TREES = 20
DEPTH = 6
SEED = 10
REPLACEMENT = "[secret]"

#: A long run with the parts that dots join to it, as in web tokens.
RUN = rf"[A-Za-z0-9+/_\-]{{{MIN_LENGTH},}}(?:\.[A-Za-z0-9+/_\-]+)*+=*"
CREDENTIAL_WORDS = r"(?i)^\W*(\w*(token|secret|passw(or)?d|credential|api_?-?key|access_?-?key|private_?-?key|auth)\w*|bearer|pwd)\W*$"
#: A credential's name with the sign that assigns to it, then the value: quoted, or up to a space or the next assignment.
ASSIGNED = (
    r"(?i)((?:token|secret|passw(?:or)?d|credential|api_?-?key|access_?-?key|private_?-?key|auth(?!ors?\b)|pwd)[\w\-]*+[\\\"'`\]]*+[ \t]*+(?:=>|:=|[=:])[ \t]*+(?:(?:bearer|basic)[ \t]++)?+)"
    r"(\\\"[^\"\\\n]++\\\"|\"(?:[^\"\\\n]|\\.)++\"|'(?:[^'\\\n]|\\.)++'|`[^`\n]++`|(?:(?![&;,{\[(][\"']?[\w.\-]++[\"']?[=:])[^\s\"`])++)"
)
#: Signs that end a sentence or a bracket around a value without quotes.
CLOSING = r"(?<![,;.)}\]>'])[,;.)}\]>']++$"
#: Stands for the place of an assignment while words are counted.
MARK = "\x01"
#: Prefixes by which issuers mark their keys.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}(\.|$)|^gh[pousr]_|^github_pat_|^glpat-|^xox[abprs]-|^sk-|^sk_live_|^AIza"
#: The last name in a text, with the signs after it.
LAST_NAME = r"(?<![\w\-])([\w\-]++)\W*+$"
#: Frequent parts of English, German, French and Spanish words.
DICTIONARY = (
    "tion ment heit keit lich schaft ung ing ion ent ant ate ous ive able ible ness less ful ship ward with that this have from they "
    "would there their what about which when make like time just know take people into year your good some could them other than then "
    "the and for are but not you all any can had her was one our out day get has him his how man new now old see two way who did its let "
    "say she too use der die das und ist nicht ein eine von mit sich auf für als auch werden aus hat dass sie nach wird bei einer um am "
    "les des une est que dans pour qui sur avec plus par pas cette sont eur eau eux ais ait que los las del por con una para como pero "
    "ción dad mente ado ida ando iendo er en re es on st ch in an le la de se he ed ly"
).split()

FEATURES = ["length", "digits", "changes", "distinct", "covered", "path", "credential_word", "assigned", "quoted", "issued"]


def findings(docs: DataFrame) -> DataFrame:
    """Every candidate with its place and features: ``doc_id, word, lead, value`` and the columns of FEATURES.

    ``word`` counts the text's words from 0; each long run of a word is a
    candidate of its own. Values of a credential's name are candidates at any
    length and with any signs. As a short one may be a common word elsewhere,
    it stands for a secret only after its ``lead``, the name and signs before
    it; for long values that is empty. Null and empty texts have no
    candidates, and further columns are not read.
    """
    found = _long_runs(docs).unionByName(_assigned_values(docs))
    return found.select("doc_id", "word", "lead", "value", *[column.cast("double").alias(name) for name, column in _features().items()])


def _long_runs(docs: DataFrame) -> DataFrame:
    words = docs.where(F.col("text").rlike(RUN)).select("doc_id", F.split("text", r"\s+").alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: F.get("words", at).rlike(RUN))
    near = lambda step: F.coalesce(F.get("words", F.col("word") + step), F.lit(""))
    found = words.select("doc_id", "words", F.explode(places).alias("word")).select(
        "doc_id", "word", near(0).alias("whole"), near(-1).alias("before"), near(-2).alias("earlier")
    )
    # Each run is seen with the text next to it only, so long words with many runs take time in proportion to their length.
    found = found.withColumn("runs", F.regexp_extract_all("whole", F.lit(RUN), F.lit(0))).withColumn("gaps", F.split("whole", RUN))
    parts = F.transform(
        "runs",
        lambda value, at: F.struct(
            value.alias("value"),
            F.concat(F.when(at > 0, F.get("runs", at - 1)).otherwise(""), F.get("gaps", at)).alias("head"),
            F.concat(F.get("gaps", at), value, F.get("gaps", at + 1)).alias("around"),
            F.when(at == 0, F.col("before")).otherwise("").alias("before"),
            F.when(at == 0, F.col("earlier")).otherwise("").alias("earlier"),
        ),
    )
    return found.select("doc_id", "word", F.lit("").alias("lead"), F.inline(parts))


def _assigned_values(docs: DataFrame) -> DataFrame:
    """Values assigned to credentials' names, without those that are long runs."""
    docs = docs.where(F.col("text").rlike(ASSIGNED))
    marked = F.regexp_replace(F.translate("text", MARK, "\x02"), ASSIGNED, f"$1{MARK}$2")
    places = F.flatten(F.transform(F.split(marked, r"\s+"), lambda word, at: F.array_repeat(at, F.regexp_count(word, F.lit(MARK)))))
    names, values = (F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(group)) for group in (1, 2))
    found = docs.select("doc_id", F.inline(F.arrays_zip(places.alias("word"), names.alias("name"), values.alias("given"))))
    quote = F.regexp_extract("given", r"^\\?[\"'`]", 0)
    inner = F.when(quote == "", F.regexp_replace("given", CLOSING, "")).otherwise(F.regexp_replace("given", r"^\\?[\"'`]|\\?[\"'`]$", ""))
    found = found.select("doc_id", "word", F.concat("name", quote).alias("head"), inner.alias("value"))
    found = found.where((F.col("value") != "") & ~F.col("value").rlike(f"^(?:{RUN})$"))
    lead = F.when(F.length("value") < MIN_LENGTH, F.col("head")).otherwise("")
    return found.select("doc_id", "word", lead.alias("lead"), "value", "head", F.col("value").alias("around"), F.lit("").alias("before"), F.lit("").alias("earlier"))


def _features() -> dict[str, Column]:
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    rest = F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    assigned = F.col("before").rlike("[=:]$") | F.col("head").rlike(r"(?i)[=:]>?\s*((bearer|basic)\s+)?\\*[\"'`]?$")
    return {
        "length": size,
        "digits": share("[0-9]"),
        "changes": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "covered": 1 - F.length(rest) / size,
        "path": F.col("around").rlike(r"://|@|\.\w{2,4}\b|/\w+/") | share("/").__gt__(0.1),
        "credential_word": F.col("before").rlike(CREDENTIAL_WORDS)
        | F.col("earlier").rlike(CREDENTIAL_WORDS)
        | F.regexp_extract("head", LAST_NAME, 1).rlike(CREDENTIAL_WORDS),
        "assigned": assigned,
        "quoted": F.col("head").rlike("[\"'`]$"),
        "issued": value.rlike(ISSUED),
    }


def labelled_examples(spark: SparkSession) -> DataFrame:
    """Findings in made-up texts with their ``label``; ``place`` numbers the kind of text."""
    rows = [{"doc_id": number, **example._asdict()} for number, example in enumerate(examples())]
    texts = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), "array<struct<doc_id long, place int, text string, value string, label double>>")))
    known = texts.select("doc_id", "place", "label", F.col("value").alias("_value"))
    return findings(texts).join(known, "doc_id").where(F.col("value").contains(F.col("_value")) | F.col("_value").contains(F.col("value"))).drop("_value")


def _as_vector(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def learn_filter(labelled: DataFrame, train_findings: int = TRAIN_FINDINGS) -> RandomForestClassificationModel | None:
    """A forest from findings with a ``label`` of 0 or 1; None unless both occur.

    ``train_findings`` bounds how many are learned from of each label.
    """
    labelled = labelled.where("label is not null")
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("label") == 1, train_findings / sizes[1.0]).otherwise(train_findings / sizes[0.0])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "word"), F.lit(1_000_000)) < share * 1_000_000)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return forest.fit(_as_vector(chosen).select("features", "label"))


def secrets(found: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """Findings that the forest takes for secrets, with its ``probability``."""
    scored = forest.transform(_as_vector(found)).withColumn("probability", vector_to_array("probability")[1])
    return scored.where("prediction = 1").drop("features", "rawPrediction", "prediction")


def scan(docs: DataFrame, scratch: Scratch, labelled: DataFrame | None = None) -> DataFrame:
    """Secrets of all documents, by a forest that learns from labelled findings.

    ``labelled`` has the columns of ``findings`` and a ``label`` of 0 or 1, both
    of which must occur; without it, made-up examples serve. Null and empty
    texts and empty tables give no rows. Texts are read once.
    """
    forest = learn_filter(labelled_examples(docs.sparkSession) if labelled is None else labelled)
    if forest is None:
        raise ValueError("labelled findings need both secrets and other values")
    # A fitted forest holds its training summary and thereby the session, which tasks can't take along; a loaded one doesn't.
    forest.save(f"{scratch.folder}/forest")
    return secrets(findings(docs), RandomForestClassificationModel.load(f"{scratch.folder}/forest"))


def redacted(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the found values replaced in ``text`` after their ``lead``; all other columns stay as they are."""
    whole = F.concat("lead", "value")
    # Longest first, as a value can be part of another.
    values = found.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set(F.struct(F.length(whole), whole.alias("whole"), "lead")), asc=False).alias("_values"))
    clean = F.aggregate("_values", F.col("text"), lambda text, value: F.replace(text, value["whole"], F.concat(value["lead"], F.lit(REPLACEMENT))))
    joined = docs.join(values, F.col("doc_id") == F.col("_id"), "left")
    return joined.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(clean)).select(docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold secrets; values are given as digests, so the report itself is safe to share."""
    return scan(read_table(spark, tables_dir, "documents"), Scratch(spark, "secrets")).select(
        "doc_id", "word", F.col("length").cast("int").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability"
    )
