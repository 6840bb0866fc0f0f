"""Credentials in documents: likely tokens, sifted by a random forest.

A scan takes as candidates every long run of key-like characters with a digit, and every
value that is assigned to a credential's name, such as a short password, and
describes them: length, how often the kind of character changes, how much of it dictionary
words cover, whether it is part of a path, and the words next to it. A random
forest, trained on labelled findings, removes false positives. Trained trees become SQL
expressions, so that scanning is one pass over the rows, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An equals sign ends a candidate: it assigns, or pads the end of a key.
KEY_LIKE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![A-Za-z0-9_+/=-]))?"

# A value after `password =`, `"api_key": "` and the like: up to the quote, or the end of the word.
ASSIGNED = (
    r"""(?<=[=:"']\s{0,2})(?<=(?i:token|secret|passw|pwd|api.?key|access.?key|private.?key|credential)[\w-]{0,8}["']?\s{0,2}[=:]\s{0,2}["']?)"""
    r"""(?:(?<=["'])[^\s"']{6,}+|(?<!["'])[^\s"'<>,;&]{5,}[^\s"'<>,;&.:?)\]}])"""
)
CANDIDATE = f"{ASSIGNED}|{KEY_LIKE}"
CONTEXT = 48

# Words that name a credential.
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"

# Common words of identifiers, paths and prose that random keys hardly ever hold.
DICTIONARY = r"(?i)(about|access|after|article|business|case|code|color|common|content|count|data|date|default|document|english|example|family|file|first|format|group|history|home|image|index|info|item|jpeg|land|level|library|light|line|link|list|local|main|market|mode|name|news|number|order|page|part|people|photo|place|point|post|product|public|report|result|school|section|service|short|sample|source|state|story|system|table|test|text|that|their|there|thing|time|title|tion|type|update|user|value|version|video|water|with|word|work|world|year)"

# Published formats that only credentials have: cloud access key ids, code-hosting tokens,
# chat tokens and live payment keys.
DISTINCTIVE_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"

# Hexadecimal keys of 32, 40 or 64 digits, which may be checksums as well.
HEXADECIMAL = r"^(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"

# Passwords that mix letters of both cases and digits.
MIXED = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{8,}$"

# What stands after a credential's name without being one.
PLACEHOLDERS = ("required", "changeme", "undefined", "your_password", "optional", "getenv()", "example", "password")

MASK = "[SECRET]"


def describe(token: Column, before: Column, after: Column) -> Column:
    """Features of a candidate between the texts before and after it."""
    length = F.length(token).cast("double")
    return F.array(
        length,
        F.regexp_count(token, F.lit("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])")) / length,
        F.regexp_count(token, F.lit("[0-9]")) / length,
        1 - F.length(F.regexp_replace(token, DICTIONARY, "")) / length,
        F.regexp_count(token, F.lit("/")).cast("double"),
        F.rlike(before, F.lit(r"[/\\.@]$")).cast("double") + F.rlike(after, F.lit(r"^[\\.@]\w")).cast("double"),
        F.rlike(before, F.lit(CREDENTIAL_WORDS)).cast("double"),
        F.rlike(before, F.lit(r"""[=:]\s*["']?$""")).cast("double"),
    )


def candidates_column(text: Column) -> Column:
    """Array of `token, features` for the candidates of a text, in order; empty for null."""
    text = F.coalesce(text, F.lit(""))
    tokens, between = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE)
    # A long name before an assignment is a candidate too, and still belongs to the text before the next one.
    placed = F.transform(tokens, lambda token, i: F.struct(
        token.alias("token"), F.right(F.concat(F.coalesce(F.get(tokens, i - 1), F.lit("")), F.get(between, i)), F.lit(CONTEXT)).alias("before"), F.left(F.get(between, i + 1), F.lit(CONTEXT)).alias("after")
    ))
    return F.transform(placed, lambda x: F.struct(x["token"].alias("token"), describe(x["token"], x["before"], x["after"]).alias("features")))


def labelled_by_format(docs: DataFrame) -> DataFrame:
    """Candidates of `docs` as `features, label`: 1 for a distinctive format, a hexadecimal key after a
    credential word, or a value of mixed characters assigned to one.

    Sixty-four built examples of either kind come first, so that any corpus can train. Half
    of them are short passwords and placeholders.
    """
    found = docs.select(F.explode(candidates_column(F.col("text"))).alias("found")).select("found.*")
    named, assigned = F.col("features")[6] > 0, F.col("features")[7] > 0
    known = (
        F.rlike("token", F.lit(DISTINCTIVE_FORMATS)) | (F.rlike("token", F.lit(HEXADECIMAL)) & named)
        | (F.rlike("token", F.lit(MIXED)) & named & assigned)
    )
    number, short = F.col("id").cast("string"), F.col("id") % 2 == 1
    password = F.left(F.translate(F.base64(F.unhex(F.md5(number))), "+/=", "!#$"), (8 + F.col("id") % 9).cast("int"))
    placeholder = F.element_at(F.array(*map(F.lit, PLACEHOLDERS)), (F.floor(F.col("id") / 2) % len(PLACEHOLDERS) + 1).cast("int"))
    examples = docs.sparkSession.range(64).select(
        F.explode(F.array(
            F.struct(F.when(short, password).otherwise(F.sha1(number)).alias("token"), F.lit('token = "').alias("before"), F.lit(1.0).alias("label")),
            F.struct(
                F.when(short, placeholder).otherwise(F.lpad(F.abs(F.xxhash64("id")).cast("string"), 16, "4")).alias("token"),
                F.when(short, "password: ").otherwise("number ").alias("before"), F.lit(0.0).alias("label"),
            ),
        )).alias("x")
    ).select(describe(F.col("x.token"), F.col("x.before"), F.lit(" ")).alias("features"), "x.label")
    return examples.union(found.select("features", known.cast("double").alias("label")))


def train_forest(labelled: DataFrame, trees: int = 15, depth: int = 5) -> Callable[[Column], Column]:
    """Trains on `features` (array) and `label` (0 or 1).

    Returns a column function from features to the share of trees that see a secret.
    """
    rows = labelled.select(array_to_vector("features").alias("features"), "label")
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)
    printed = [part.splitlines()[1:] for part in re.split(r"\n\s*Tree \d+", model.toDebugString)[1:]]
    return lambda features: reduce(Column.__add__, (_tree(iter(lines), features) for lines in printed)) / len(printed)


def _tree(lines: Iterator[str], features: Column) -> Column:
    """The next node of a printed tree, and all below it, as nested conditions."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, bound = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
    low = _tree(lines, features)
    next(lines)  # the "Else" of this node
    return F.when(features[int(feature)] <= float(bound), low).otherwise(_tree(lines, features))


def scan(docs: DataFrame, forest: Callable[[Column], Column], threshold: float = 0.5) -> DataFrame:
    """`docs` with `secrets`: an array of `token, score` whose score reaches `threshold`.

    Distinctive formats score 1, other candidates what the forest gives them.
    Null and empty texts have none; a token that occurs twice is listed twice. Rows and
    other columns stay as they are.
    """
    scored = F.transform(candidates_column(F.col("text")), lambda x: F.struct(
        x["token"].alias("token"), F.when(F.rlike(x["token"], F.lit(DISTINCTIVE_FORMATS)), 1.0).otherwise(forest(x["features"])).alias("score")
    ))
    return docs.withColumn("secrets", F.filter(scored, lambda x: x["score"] >= threshold))


def redact(text: Column, secrets: Column) -> Column:
    """The text with every found token replaced by a mask.

    Longer tokens go first: one that begins or ends with another is masked as a whole.
    """
    tokens = F.array_distinct(F.transform(secrets, lambda x: F.struct(F.length(x["token"]), x["token"].alias("token"))))
    return F.aggregate(F.sort_array(tokens, asc=False), text, lambda kept, found: F.replace(kept, found["token"], F.lit(MASK)))
