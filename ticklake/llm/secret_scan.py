"""Finding credentials in texts, with a random forest that removes false positives.

Every long run of key-like characters is a candidate, and so is whatever
is assigned to a name such as password. A forest trained on
labelled findings judges it by its length, its character transitions, how much
of it dictionary words cover, path characters, and the words around it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: At least 16 key-like characters, among them a digit, or capitals throughout.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9]|[A-Z]{16})[A-Za-z0-9_+/-]{16,}+"
SECRET_WORDS = "password|passwd|pwd|secret|token|api.?key|access.?key|credential|auth|bearer"
#: What else is assigned to a secret word directly before it: from 4 characters on, marks and passphrases included.
ASSIGNED = rf"""(?<=[=:\s"'])(?<=[=:]\s{{0,3}}["']?)(?<=(?i:{SECRET_WORDS})["']?\s{{0,3}}[=:]\s{{0,3}}["']?)[A-Za-z0-9_+/@!#$%^*?~-]{{4,}}+"""
ANY = f"{ASSIGNED}|{CANDIDATE}"
#: Characters looked at before and after a candidate.
BEFORE, AFTER = 32, 8
REDACTED = "[secret]"

HARMLESS_WORDS = "commit|revision|sha|md5|checksum|digest|hash|uuid|version|build|example|sample|order|invoice|phone|card"
#: Fragments of ordinary words, which random keys rarely contain.
DICTIONARY = "tion|ing|the|and|ent|ion|ver|con|com|pro|ment|able|ight|ough|data|file|user|name|test|page|list|item|home|lib|bin|src|usr|index|image|report|python|spark|schaft|keit|ung|eau|que|ado"


def _features() -> dict[str, Column]:
    key, near = F.col("candidate"), F.lower(F.concat(F.col("before"), F.lit(" "), F.col("after")))
    size = F.length(key)

    def share(pattern: str, of: Column = key) -> Column:
        return F.regexp_count(of, F.lit(pattern)) / size

    return {
        "length": size,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "letter_digit": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "vowel_consonant": share("(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"),
        "marks": share("[^A-Za-z0-9_/.-]"),
        "different": F.size(F.array_distinct(F.split(key, ""))) / size,
        "dictionary": F.lit(1.0) - F.length(F.regexp_replace(F.lower(key), DICTIONARY, "")) / size,
        "path": F.regexp_count(F.concat(F.substring(F.col("before"), -3, 3), key), F.lit("[/:.]|-")).cast("double"),
        "assigned": F.rlike(F.col("before"), F.lit("[=:]\\s*[\"']?$")).cast("double"),
        "secret_word": F.rlike(near, F.lit(SECRET_WORDS)).cast("double"),
        "harmless_word": F.rlike(near, F.lit(HARMLESS_WORDS)).cast("double"),
    }


def candidates(docs: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """One row per place of a candidate in a text: the id columns, begin (from 0), candidate, before, after."""
    text, pattern = F.col(text_col), F.lit(ANY)
    keys = F.regexp_extract_all(text, pattern, F.lit(0))
    found = docs.where(F.regexp_like(text, pattern)).select(*id_cols, keys.alias("_keys"), F.split(text, ANY).alias("_gaps"))
    n = F.size("_keys")
    # Each candidate with the text up to it from the one before, and with what follows it.
    places = F.arrays_zip(F.slice("_gaps", F.lit(1), n).alias("gap"), F.col("_keys").alias("key"), F.slice("_gaps", F.lit(2), n).alias("next_gap"), F.slice("_keys", F.lit(2), n).alias("next_key"))
    place = "struct<begin:int,candidate:string,before:string,after:string>"

    def step(seen: Column, x: Column) -> Column:
        before, begin = F.right(F.concat(seen["before"], x["gap"]), F.lit(BEFORE)), seen["end"] + F.length(x["gap"])
        after = F.left(F.concat(x["next_gap"], F.coalesce(x["next_key"], F.lit(""))), F.lit(AFTER))
        row = F.struct(begin.alias("begin"), x["key"].alias("candidate"), before.alias("before"), after.alias("after"))
        return F.struct((begin + F.length(x["key"])).alias("end"), F.right(F.concat(before, x["key"]), F.lit(BEFORE)).alias("before"), F.array_append(seen["places"], row).alias("places"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("before"), F.array().cast(f"array<{place}>").alias("places"))
    return found.select(*id_cols, F.inline(F.aggregate(places, start, step, lambda seen: seen["places"])))


def made_up_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings to start from: candidate, before, after, secret. All are made up from hashes of row numbers.

    Secrets are keys and passwords in the forms that services and settings
    files use. The rest are what scanners mistake for them: checksums, commit
    ids, serial and card numbers, identifiers, paths and long words.
    """
    n = F.col("id").cast("string")
    hexed = F.sha2(n, 256)
    digits = F.regexp_replace(F.concat(hexed, F.sha2(F.concat(n, F.lit("n")), 256)), "[a-f]", "")
    base32 = F.translate(F.upper(F.concat(hexed, F.sha2(F.concat(n, F.lit("b")), 256))), "0189ABCDEF", "QJXK")
    letters = F.translate(F.upper(F.sha2(F.concat(n, F.lit("k")), 256)), "0123456789ABCDEF", "GHKMNPQRST27VWXY")
    base64 = F.regexp_replace(F.base64(F.unhex(hexed)), "=", "")
    syllables = F.transform(F.sequence(F.lit(1), F.lit(9)), lambda i: F.element_at(
        F.array(*map(F.lit, ["tion", "er", "the", "an", "ing", "re", "st", "ou", "en", "ment", "keit", "eau", "ado", "ly", "ble", "sch"])), F.pmod(F.xxhash64("id", i), F.lit(16)).cast("int") + 1))
    word = F.array_join(syllables, "")
    kinds = [  # before, candidate, secret
        ('token = "', F.substring(hexed, 1, 40), True),
        ("password=", F.substring(hexed, 1, 18), True),
        ("password=", F.concat(F.substring(word, 1, 5), F.substring(hexed, 1, 4)), True),
        ("pwd: ", F.substring(base64, 1, 10), True),
        ("password=", F.substring(word, 1, 24), True),
        ("secret: ", F.concat(F.substring(word, 1, 1), F.lit("@"), F.substring(word, 2, 3), F.lit("!"), F.substring(hexed, 1, 5)), True),
        ("", F.concat(F.lit("AKIA"), F.substring(letters, 1, 16)), True),
        ("secret: ", F.substring(base64, 1, 40), True),
        ("api_key=", F.concat(F.lit("sk_live_"), F.substring(base64, 1, 24)), True),
        ("", F.concat(F.lit("ghp_"), F.substring(F.regexp_replace(base64, "[+/]", "x"), 1, 36)), True),
        ("password: ", F.substring(word, 1, 8), False),
        ("token = ", F.substring(word, 1, 5), False),
        ("commit ", F.substring(hexed, 1, 40), False),
        ("sha256: ", hexed, False),
        ("", F.substring(digits, 1, 16), False),
        ("order ", F.substring(digits, 1, 18), False),
        ("", F.concat(F.lit("/usr/lib/"), F.substring(word, 1, 12), F.lit("/"), F.substring(digits, 1, 2)), False),
        ("https://", F.concat_ws("-", F.slice(syllables, 1, 5)), False),
        ("", F.concat(word, F.substring(digits, 1, 2)), False),
        ("", F.upper(word), False),
    ]
    kind = (F.col("id") % len(kinds)).cast("int") + 1
    of = lambda i: F.element_at(F.array(*[F.struct(F.lit(k[0]).alias("before"), k[1].alias("candidate"), F.lit(k[2]).alias("secret")) for k in kinds]), i)
    made = spark.range(rows).select("id", of(kind).alias("kind"), F.concat(F.slice(syllables, 1, 2)[0], F.lit(" "), F.slice(syllables, 3, 2)[0], F.lit(" ")).alias("text"))
    return made.select("kind.candidate", F.concat("text", "kind.before").alias("before"), F.lit(" ").alias("after"), "kind.secret")


def train(findings: DataFrame) -> PipelineModel:
    """A forest from labelled findings: candidate, before, after, secret (boolean). They should fit on one machine."""
    rows = findings.withColumns(_features()).withColumn("label", F.col("secret").cast("double"))
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=11, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[VectorAssembler(inputCols=list(_features()), outputCol="features"), forest]).fit(rows)


def judge(found: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``score`` (the share of the forest that sees a secret) and ``is_secret`` to candidates."""
    judged = model.transform(found.withColumns(_features()))
    return judged.select(*found.columns, vector_to_array("probability")[1].alias("score")).withColumn("is_secret", F.col("score") >= 0.5)


def scan_secrets(docs: DataFrame, model: PipelineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per place of a candidate in each document: id, begin, candidate, before, after, score, is_secret.

    Null and empty texts have none; repeated rows give their findings again;
    other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return judge(candidates(source, ["id"]), model).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, model: PipelineModel, text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``REDACTED``; rows and columns stay.

    A string that is judged a secret in one place of a text is replaced in all,
    a short one only where it isn't part of a longer word.
    Texts without candidates pass as they are. The others are matched with
    their secrets by a hash of the text, so ids may repeat or be null.
    """
    text = F.col(text_col)
    suspect = F.coalesce(F.regexp_like(text, F.lit(ANY)), F.lit(False))
    keyed = docs.where(suspect).withColumn("_text_key", F.sha2(text, 256))
    found = judge(candidates(keyed, ["_text_key"], text_col), model).where("is_secret")
    # The longest first, as one secret may be part of another.
    secrets = found.groupBy("_text_key").agg(F.sort_array(F.collect_set(F.struct(F.length("candidate"), "candidate")), asc=False).alias("_secrets"))
    whole = lambda s: F.concat(F.lit(r"(?<![A-Za-z0-9_+/-])\Q"), s["candidate"], F.lit(r"\E(?![A-Za-z0-9_+/-])"))
    clean = F.aggregate("_secrets", text, lambda t, s: F.when(F.length(s["candidate"]) < 16, F.regexp_replace(t, whole(s), F.lit(REDACTED))).otherwise(F.replace(t, s["candidate"], F.lit(REDACTED))))
    redacted = keyed.join(secrets, "_text_key", "left").withColumn(text_col, F.when(F.col("_secrets").isNull(), text).otherwise(clean))
    return docs.where(~suspect).unionByName(redacted.select(docs.columns))
