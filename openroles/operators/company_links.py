"""Finding the records of one firm among differently spelled company records.

Registration numbers say for some records which belong together. A logistic
regression learns from them how much an equal or a different name, phone or
address says, and then judges the pairs of all records. Only pairs with nearly the
same name are compared: a name is filed under itself and under every form with
one character left out, so names that differ by one typing error meet.

Records that are alike in name, phone, address and number are judged once.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openroles.functions.text import company_key
from openroles.operators.components import connected_components
from openroles.session import materialize

#: English endings of company names and how they are written in Korean.
ENDINGS = {"systems": "시스템즈", "data": "데이터", "tech": "테크", "soft": "소프트", "labs": "랩스"}
#: Chance from which two records are taken for the same firm.
LEAST_CHANCE = 0.7
EVIDENCE = (
    "other_name", "same_phone", "other_phone", "same_street", "same_district", "other_street", "other_district", "common_name",
    "only_name",
)


def plain_name(name: str) -> Column:
    """A company name without legal form, white space and case, its English ending written in Korean."""
    plain = F.lower(F.regexp_replace(company_key(F.replace(F.col(name), F.lit("㈜"), F.lit("(주)"))), r"(?U)[\s.,]+", ""))
    for english, korean in ENDINGS.items():
        plain = F.regexp_replace(plain, f"{english}$", korean)
    return plain


def company_profiles(records: DataFrame) -> DataFrame:
    """Each record with its plain name, phone digits, district, street (NULL where only the district is known)."""
    words = F.split(F.trim("address"), r"\s+")
    return records.select(
        "record_id", "reg_no", plain_name("name").alias("name"),
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone"),
        F.nullif(F.concat_ws(" ", F.slice(words, 1, 2)), F.lit("")).alias("district"),
        F.when(F.size(words) > 2, F.concat_ws(" ", words)).alias("street"),
    )


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pairs of different profiles with nearly the same name, and the evidence for and against their being one firm.

    ``profiles`` has distinct rows with an ``id``, and ``uses``, the number of firms' phones and streets under their name.
    """
    places = F.sequence(F.lit(1), F.length("name"))
    shorter = F.transform(places, lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    forms = F.array_distinct(F.concat(F.array("name"), F.when(F.length("name") > 2, shorter).otherwise(F.array().cast("array<string>"))))
    filed = profiles.filter("name <> ''").withColumn("form", F.explode(forms))
    a, b = filed.alias("a"), filed.alias("b")
    met = a.join(b, (F.col("a.form") == F.col("b.form")) & (F.col("a.id") < F.col("b.id")))

    def same(column: str) -> Column:
        return F.coalesce(F.col(f"a.{column}") == F.col(f"b.{column}"), F.lit(False))

    def other(column: str) -> Column:
        return F.coalesce(F.col(f"a.{column}") != F.col(f"b.{column}"), F.lit(False))

    known = same("phone") | other("phone") | same("district") | other("district")
    evidence = {
        "other_name": other("name"), "same_phone": same("phone"), "other_phone": other("phone"),
        "same_street": same("street"), "same_district": same("district") & ~same("street") & ~other("street"),
        "other_street": other("street") & same("district"), "other_district": other("district"),
        "common_name": F.log1p(F.greatest("a.uses", "b.uses")), "only_name": ~known,
    }
    columns = [e.cast("double").alias(name) for name, e in evidence.items()]
    pairs = met.select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.reg_no").alias("reg_a"), F.col("b.reg_no").alias("reg_b"), *columns
    )
    return pairs.dropDuplicates(["a", "b"])


def link_company_records(records: DataFrame, known: Column, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """``record_id`` and ``company_id``, which records of one firm share.

    ``known`` tells which registration numbers may be used: they train the
    model, records that share one always belong together, and pairs with
    two different ones are never linked directly.
    """
    spark = records.sparkSession
    rows = company_profiles(records.withColumn("reg_no", F.when(known, F.col("reg_no"))))
    columns = ["name", "phone", "district", "street", "reg_no"]
    rows = materialize(rows, spark, "company-profiles")
    names = rows.groupBy("name").agg(F.approx_count_distinct(F.coalesce("street", "phone")).alias("uses"))
    distinct = rows.groupBy(*columns).agg(F.min("record_id").alias("id")).join(names, "name", "left")
    distinct = materialize(distinct, spark, "distinct-profiles")
    pairs = materialize(candidate_pairs(distinct), spark, "company-pairs")

    assembler = VectorAssembler(inputCols=list(EVIDENCE), outputCol="evidence")
    labelled = pairs.filter(F.col("reg_a").isNotNull() & F.col("reg_b").isNotNull())
    labelled = assembler.transform(labelled.withColumn("label", (F.col("reg_a") == F.col("reg_b")).cast("double")))
    links = distinct.groupBy("reg_no").agg(F.min("id").alias("first")).join(distinct, "reg_no").select(F.col("id").alias("a"), F.col("first").alias("b"))
    if labelled.select("label").distinct().count() == 2:
        model = LogisticRegression(featuresCol="evidence", regParam=1e-3).fit(labelled)
        judged = model.transform(assembler.transform(pairs))
        apart = F.coalesce(F.col("reg_a") != F.col("reg_b"), F.lit(False))
        links = links.unionByName(
            judged.filter((vector_to_array("probability")[1] >= least_chance) & ~apart).select("a", "b")
        )
    firms = connected_components(links)
    placed = distinct.join(firms, F.col("id") == F.col("node"), "left")
    placed = placed.select(*[F.col(c).alias(f"_{c}") for c in columns], F.coalesce("component", "id").alias("company_id"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return rows.join(placed, same).select("record_id", "company_id")


def shared_pairs(linked: DataFrame, records: DataFrame) -> DataFrame:
    """How well linked records agree with their registration numbers, as shares of pairs of records.

    ``precision``: of the pairs with one company id, those with one number;
    ``recall``: of the pairs with one number, those with one company id.
    """
    rows = linked.join(records.filter(F.col("reg_no").isNotNull()).select("record_id", "reg_no"), "record_id")
    cells = rows.groupBy("company_id", "reg_no").count()

    def pairs(column: Column) -> Column:
        return F.sum(column * (column - 1) / 2)

    both = cells.agg(pairs(F.col("count")).alias("both"))
    one = [cells.groupBy(c).agg(F.sum("count").alias("n")).agg(pairs(F.col("n")).alias(c)) for c in ("company_id", "reg_no")]
    found = [df.first()[0] or 0.0 for df in (both, *one)]
    shares = [found[0] / n if n else 1.0 for n in found[1:]]
    return linked.sparkSession.createDataFrame([(float(shares[0]), float(shares[1]))], "precision double, recall double")
