"""Record linkage jobs: field weights for probabilistic matching, and a learned pair scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unirecord.functions.text import fold_accents, ANSWER_ACCENTS
from unirecord.operators import consolidation as C
from unirecord.operators import idgraph as G
from unirecord.operators.identity import canonical_id_map
from unirecord.operators.linkage import linkage_weights
from unirecord.operators.selection import best_per_key, open_period_filter
from unirecord.operators.standardize import standardize_patients
from unirecord.functions.dates import parse_date
from unirecord.functions.text import is_blank
from unirecord.sources.extracts import read_extract

K = "ipp_canonique"
# City is left out: it repeats the postcode, and two copies of one fact break the
# conditional independence the model assumes.
LINKAGE_FIELDS = ("family_name", "given_names", "birth_date", "gender", "postcode")
WEIGHT_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("m_probability", T.DoubleType()),
    T.StructField("u_probability", T.DoubleType()),
    T.StructField("agreement_weight", T.DoubleType()),
    T.StructField("disagreement_weight", T.DoubleType()),
    T.StructField("match_proportion", T.DoubleType()),
    T.StructField("pairs", T.LongType()),
])


def _nonempty(c):
    return F.when(c != "", c)


def _latest_open_address(addresses: DataFrame, id_col: str = "ipp") -> DataFrame:
    """Per raw id: postcode and city of its latest open address."""
    rows = open_period_filter(addresses).withColumn("start", parse_date("date_debut"))
    best = best_per_key(rows, id_col, [F.col("start").desc_nulls_last(), F.col("code_postal").desc_nulls_last(),
                                       F.col("ville").desc_nulls_last()])
    return best.select(F.col(id_col).alias("aid"),
                       _nonempty(F.trim("code_postal")).alias("postcode"),
                       _nonempty(F.upper(F.trim("ville"))).alias("city"))


def linkage_fields(records: DataFrame, addresses: DataFrame) -> DataFrame:
    """One comparable profile per identifier: its preferred record and latest open address.

    Identifiers, not records, are the units to link: repeated and near-duplicate records of
    one id are the same registration, and an id shared by many unidentified admissions must
    count once, not as thousands of agreeing pairs.
    """
    std = standardize_patients(records.where(F.col("ipp").isNotNull()))
    order = [F.when(is_blank("date_fin_validite"), 0).otherwise(1).asc(),
             F.col("nom_naissance_norm").desc_nulls_last(), F.col("prenoms_norm").desc_nulls_last(),
             F.col("date_naissance_norm").desc_nulls_last(), F.col("date_deces_norm").desc_nulls_last(),
             F.col("gender_fhir").desc_nulls_last()]
    profile = best_per_key(std, "ipp", order)
    addr = _latest_open_address(addresses)
    joined = profile.join(addr, profile["ipp"] == addr["aid"], "left")
    return joined.select(
        "ipp",
        _nonempty(F.col("nom_naissance_norm")).alias("family_name"),
        _nonempty(F.upper(F.col("prenoms_norm"))).alias("given_names"),
        F.col("date_naissance_norm").alias("birth_date"),
        F.when(F.col("gender_fhir") != "unknown", F.col("gender_fhir")).alias("gender"),
        "postcode", "city",
    )


def record_linkage_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fellegi-Sunter agreement and disagreement weights per identity field, over identifiers.

    u probabilities are the chance agreement rates over all record pairs; m probabilities and
    the match proportion are fitted by EM on the exact agreement-pattern counts.
    """
    fields = linkage_fields(read_extract(spark, folder, "patient_records"),
                            read_extract(spark, folder, "address_history"))
    rows = linkage_weights(fields, LINKAGE_FIELDS)
    return spark.createDataFrame(rows, WEIGHT_SCHEMA)


# ---------------------------------------------------------------- learned duplicate scorer

FEATURES = ("same_family", "family_distance", "same_family_sound", "same_given", "given_distance",
            "same_birth_date", "birth_years_apart", "same_gender", "same_postcode", "same_city")


def _patients(spark, folder):
    id_map = canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))
    survivors = C.survivors_of(read_extract(spark, folder, "patient_records"), id_map)
    addresses = C.current_address_rows(read_extract(spark, folder, "address_history"), id_map)
    addr = addresses.select(F.col(K).alias("ak"), _nonempty(F.trim("code_postal")).alias("postcode"),
                            _nonempty(F.upper(F.trim("ville"))).alias("city"))
    p = survivors.where(F.col(K).isNotNull()).join(addr, F.col(K) == F.col("ak"), "left")
    return p.select(K, F.col("nom_naissance_norm").alias("family"),
                    F.upper(fold_accents(F.col("prenoms_norm"), ANSWER_ACCENTS)).alias("given"),
                    F.col("date_naissance_norm").alias("birth"), "gender_fhir", "postcode", "city")


# Hash buckets per birth year for contrast pairs.
CONTRAST_BUCKETS = 64


def candidate_pairs(patients: DataFrame, clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of canonical patients to score, each formed without pairing whole groups.

    * known duplicates: the two canonical ids of every merge link (one pair per link);
    * look-alikes: patients with equal surname, birth date and gender, as in the probable
      duplicate rule;
    * contrast pairs: each patient with the smallest id of the next hash bucket of its birth
      year, one pair per patient.

    The label is 1 when both patients lie in the same merge cluster.
    """
    ids = patients.select(K)
    known = (links.join(ids, F.col("id_a") == F.col(K), "left_semi")
             .join(ids, F.col("id_b") == F.col(K), "left_semi"))
    rule_cols = ("family", "birth", "gender_fhir")
    r = patients.where(F.col("family").isNotNull() & (F.col("family") != "") & F.col("birth").isNotNull()
                       & (F.col("gender_fhir") != "unknown")).select(K, *rule_cols)
    look_alike = (r.select(F.col(K).alias("id_a"), *rule_cols).join(r.select(F.col(K).alias("id_b"), *rule_cols),
                                                                     list(rule_cols))
                  .where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b"))
    bucketed = patients.where(F.col("birth").isNotNull()).select(
        K, F.year("birth").alias("y"), F.pmod(F.xxhash64(K), F.lit(CONTRAST_BUCKETS)).alias("b"))
    reps = bucketed.groupBy(F.col("y").alias("ry"), F.col("b").alias("rb")).agg(F.min(K).alias("rep"))
    nxt = bucketed.withColumn("nb", F.pmod(F.col("b") + 1, F.lit(CONTRAST_BUCKETS)))
    contrast = (nxt.join(reps, (F.col("y") == F.col("ry")) & (F.col("nb") == F.col("rb")))
                .where(F.col(K) != F.col("rep"))
                .select(F.least(K, "rep").alias("id_a"), F.greatest(K, "rep").alias("id_b")))
    pairs = known.unionByName(look_alike).unionByName(contrast).distinct()
    c = clusters.select(F.col("ipp").alias("cid"), "cluster_id")
    ca = c.select(F.col("cid").alias("la"), F.col("cluster_id").alias("ca"))
    cb = c.select(F.col("cid").alias("lb"), F.col("cluster_id").alias("cb"))
    return (pairs.join(ca, F.col("id_a") == F.col("la"), "left").join(cb, F.col("id_b") == F.col("lb"), "left")
            .select("id_a", "id_b",
                    F.coalesce(F.col("ca") == F.col("cb"), F.lit(False)).cast("double").alias("label")))


def merge_links(lifecycle: DataFrame) -> DataFrame:
    """Canonical id pairs (id_a < id_b) joined by a merge link, both ends resolved one hop."""
    id_map = canonical_id_map(lifecycle).select(F.col("ipp_source").alias("s"), F.col(K).alias("c")).distinct()
    edges = G.merge_edges(lifecycle)
    a = edges.join(id_map, edges["src"] == id_map["s"], "left").select(
        "src", "dst", F.coalesce("c", "src").alias("ca"))
    b = a.join(id_map, a["dst"] == id_map["s"], "left").select("ca", F.coalesce("c", "dst").alias("cb"))
    return (b.where(F.col("ca") != F.col("cb"))
            .select(F.least("ca", "cb").alias("id_a"), F.greatest("ca", "cb").alias("id_b")).distinct())


def pair_features(pairs: DataFrame, patients: DataFrame) -> DataFrame:
    a = patients.select(*[F.col(c).alias(f"{c}_a") for c in patients.columns])
    b = patients.select(*[F.col(c).alias(f"{c}_b") for c in patients.columns])
    j = pairs.join(a, F.col("id_a") == F.col(f"{K}_a")).join(b, F.col("id_b") == F.col(f"{K}_b"))

    def eq(c):
        return F.coalesce((F.col(f"{c}_a") == F.col(f"{c}_b")).cast("double"), F.lit(0.0))

    def dist(c):
        return F.coalesce(F.levenshtein(F.col(f"{c}_a"), F.col(f"{c}_b")).cast("double"), F.lit(10.0))

    return j.select(
        "id_a", "id_b", "label",
        eq("family").alias("same_family"), dist("family").alias("family_distance"),
        F.coalesce((F.soundex("family_a") == F.soundex("family_b")).cast("double"), F.lit(0.0)).alias("same_family_sound"),
        eq("given").alias("same_given"), dist("given").alias("given_distance"),
        eq("birth").alias("same_birth_date"),
        F.coalesce(F.abs(F.year("birth_a") - F.year("birth_b")).cast("double"), F.lit(99.0)).alias("birth_years_apart"),
        F.coalesce(((F.col("gender_fhir_a") == F.col("gender_fhir_b")) & (F.col("gender_fhir_a") != "unknown"))
                   .cast("double"), F.lit(0.0)).alias("same_gender"),
        eq("postcode").alias("same_postcode"), eq("city").alias("same_city"),
    )


def duplicate_person_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a logistic scorer of 'same real person' for pairs of canonical patients.

    Known duplicates are canonical patients joined by merge links (chains and cycles that
    one-hop resolution leaves apart); look-alike and contrast pairs outside a merge cluster are
    non-matches (see :func:`candidate_pairs`). One pair in five, chosen by a hash of the pair,
    is held out. Returns every scored pair with its split.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    lifecycle = read_extract(spark, folder, "ipp_lifecycle")
    edges = G.merge_edges(lifecycle)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    clusters = G.connected_components(nodes, edges).select(F.col("node").alias("ipp"), "cluster_id")
    patients = G.cut_lineage(_patients(spark, folder))
    featured = pair_features(candidate_pairs(patients, clusters, merge_links(lifecycle)), patients)
    featured = featured.withColumn(
        "split", F.when(F.pmod(F.xxhash64("id_a", "id_b"), F.lit(5)) == 0, "test").otherwise("train"))
    featured = G.cut_lineage(featured)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(featured.where(F.col("split") == "train"))
    scored = model.transform(featured)
    prob = F.element_at(vector_to_array("probability"), 2)
    return scored.select("id_a", "id_b", "label", prob.alias("score"), "split", *FEATURES)
