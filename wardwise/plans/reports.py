"""Marts and reports over the hospital star schema.

Facts are aggregated before they meet other facts: procedures are reduced to
one row per stay (count and cost) and joined to stays afterwards.  Where a
report repeats a stay once per procedure, as the original views do, each stay
carries the weight ``greatest(procedures, 1)`` instead of being repeated.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwise.functions.dates import completed_years, key_of, key_to_date, month_start, next_month, trailing_first_day, ts_lit
from wardwise.functions.numeric import exact_mean, rounded_ratio, truncated_mean, weighted_mean
from wardwise.operators.calendar import Calendar, calendar_lookup, dim_time
from wardwise.operators.dedupe import latest_per_key
from wardwise.operators.scd2 import current_rows


def procedures_per_stay(fact_procedure: DataFrame) -> DataFrame:
    """admission_key, procedure count and summed cost (NULL when no cost) per stay."""
    return fact_procedure.groupBy("admission_key").agg(
        F.count(F.lit(1)).alias("n_procedures"), F.sum("cost").alias("procedure_cost")
    )


def _with_procedures(stays: DataFrame, fact_procedure: DataFrame) -> DataFrame:
    per_stay = procedures_per_stay(fact_procedure).withColumnRenamed("admission_key", "__ak")
    j = stays.join(per_stay, stays["admission_key"] == per_stay["__ak"], "left").drop("__ak")
    n = F.coalesce(F.col("n_procedures"), F.lit(0))
    return j.withColumn("n_procedures", n).withColumn("__w", F.greatest(n, F.lit(1)))


# --------------------------------------------------------------------- marts
def daily_metrics(fact_admission: DataFrame, fact_procedure: DataFrame, day: date, created: datetime) -> DataFrame:
    """One row for ``day`` over stays admitted on or before it, each once per procedure.

    Admissions count by load date (created_date), revenue, stay length and
    procedures are cumulative, and occupancy means open now.
    """
    dk = key_of(day)
    stays = fact_admission.filter(F.col("admission_date_key") <= dk)
    j = _with_procedures(stays, fact_procedure)
    w = F.col("__w")
    created_today = F.to_date("created_date") == F.lit(day)
    zero = F.lit(0)
    agg = j.agg(
        F.sum(F.when(created_today, w).otherwise(zero)).alias("total_admissions"),
        F.sum(F.when(F.col("discharge_date_key") == dk, w).otherwise(zero)).alias("total_discharges"),
        F.sum(F.when(F.col("discharge_date_key").isNull(), w).otherwise(zero)).alias("current_occupancy"),
        weighted_mean("length_of_stay_days", w, 2, "decimal(15,2)").alias("average_length_of_stay"),
        F.sum(F.col("treatment_cost") * w).cast("decimal(15,2)").alias("total_revenue"),
        F.sum("n_procedures").alias("total_procedures"),
        F.sum(F.when(created_today & (F.col("admission_type") == "Emergency"), w).otherwise(zero)).alias("emergency_admissions"),
        F.sum(F.when(created_today & (F.col("admission_type") == "Elective"), w).otherwise(zero)).alias("elective_admissions"),
    )
    counts = ["total_admissions", "total_discharges", "current_occupancy", "total_procedures", "emergency_admissions", "elective_admissions"]
    return agg.select(
        F.lit(day).alias("metric_date"),
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) if c in counts else F.col(c) for c in agg.columns],
        ts_lit(created).alias("created_date"),
    ).select(
        "metric_date", "total_admissions", "total_discharges", "current_occupancy", "average_length_of_stay",
        "total_revenue", "total_procedures", "emergency_admissions", "elective_admissions", "created_date",
    )


def daily_metrics_by_admission_day(
    fact_admission: DataFrame, fact_procedure: DataFrame, first: date, last: date, created: datetime
) -> DataFrame:
    """Daily metrics for every day of a span, each stay counted once.

    Per-day totals come from one aggregation of the facts by day; cumulative
    columns and occupancy are running sums over the day spine, whose length
    is the number of days, not the number of stays.
    """
    spark = fact_admission.sparkSession
    stays = _with_procedures(fact_admission, fact_procedure)
    first_key, last_key = key_of(first), key_of(last)
    adm, dis = F.col("admission_date_key"), F.col("discharge_date_key")
    # A stay admitted before the span counts from its first day.
    start_day = F.greatest(key_to_date(adm), F.lit(first))
    per_admission_day = stays.filter(adm <= last_key).groupBy(start_day.alias("day")).agg(
        F.count_if(adm >= first_key).alias("admitted"),
        F.count_if((adm >= first_key) & (F.col("admission_type") == "Emergency")).alias("emergency"),
        F.count_if((adm >= first_key) & (F.col("admission_type") == "Elective")).alias("elective"),
        F.count(F.lit(1)).alias("opened"),
        F.sum("length_of_stay_days").alias("los_sum"),
        F.count("length_of_stay_days").alias("los_n"),
        F.sum("treatment_cost").alias("revenue"),
        F.sum("n_procedures").alias("procedures"),
    )
    # Occupancy: +1 from the admission day, -1 from the discharge day when it is later.
    closes = fact_admission.filter(dis.isNotNull() & (dis > adm) & (adm <= last_key) & (dis <= last_key)).groupBy(
        F.greatest(key_to_date(dis), F.lit(first)).alias("day")
    ).agg(F.count(F.lit(1)).alias("closed"))
    never_open = fact_admission.filter(dis.isNotNull() & (dis <= adm) & (adm <= last_key)).groupBy(start_day.alias("day")).agg(
        F.count(F.lit(1)).alias("void")
    )
    discharged = fact_admission.filter(dis.between(first_key, last_key)).groupBy(key_to_date(dis).alias("day")).agg(
        F.count(F.lit(1)).alias("discharged")
    )
    spine = Calendar(first, last).dim_date(spark).select(F.col("full_date").alias("day"))
    daily = (
        spine.join(per_admission_day, "day", "left")
        .join(closes, "day", "left")
        .join(never_open, "day", "left")
        .join(discharged, "day", "left")
        .na.fill(0, ["admitted", "emergency", "elective", "opened", "los_n", "procedures", "closed", "void", "discharged"])
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(
        "day", "admitted", "discharged", "emergency", "elective",
        F.sum(F.col("opened") - F.col("closed") - F.col("void")).over(running).alias("occupancy"),
        F.sum("los_sum").over(running).alias("los_sum"),
        F.sum("los_n").over(running).alias("los_n"),
        F.sum("revenue").over(running).alias("revenue"),
        F.sum("procedures").over(running).alias("procedures"),
    )
    return cum.select(
        F.col("day").alias("metric_date"),
        F.col("admitted").cast("long").alias("total_admissions"),
        F.col("discharged").cast("long").alias("total_discharges"),
        F.col("occupancy").cast("long").alias("current_occupancy"),
        rounded_ratio(F.col("los_sum"), F.col("los_n"), 2, "decimal(15,2)").alias("average_length_of_stay"),
        F.col("revenue").cast("decimal(15,2)").alias("total_revenue"),
        F.col("procedures").cast("long").alias("total_procedures"),
        F.col("emergency").cast("long").alias("emergency_admissions"),
        F.col("elective").cast("long").alias("elective_admissions"),
        ts_lit(created).alias("created_date"),
    )


def _department_rows(stays: DataFrame, group_cols: list, created: datetime) -> DataFrame:
    los = F.col("length_of_stay_days")
    n, total = F.count(los), F.sum(los)
    agg = stays.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total_admissions"),
        rounded_ratio(total, n, 2, "decimal(15,2)").alias("average_length_of_stay"),
        F.sum("treatment_cost").cast("decimal(15,2)").alias("total_revenue"),
        # Placeholder score from the unrounded mean stay: below 3, below 7, else.
        F.when((n > 0) & (total < n * 3), Decimal("4.50"))
        .when((n > 0) & (total < n * 7), Decimal("4.20"))
        .otherwise(Decimal("3.80"))
        .cast("decimal(3,2)")
        .alias("patient_satisfaction_score"),
    )
    return agg.select(
        "department", "metric_month", F.col("total_admissions").cast("long"), "average_length_of_stay", "total_revenue",
        "patient_satisfaction_score",
        (F.col("total_admissions") * F.lit(Decimal("0.05"))).cast("decimal(15,2)").alias("readmission_rate"),
        ts_lit(created).alias("created_date"),
    )


def department_stays(fact_admission: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    docs = current_rows(dim_doctor).select(F.col("doctor_key").alias("__dk"), "department")
    return fact_admission.join(docs, fact_admission["doctor_key"] == docs["__dk"]).drop("__dk")


def department_performance(fact_admission: DataFrame, dim_doctor: DataFrame, month: date, created: datetime) -> tuple[DataFrame, DataFrame]:
    """Department rows for the month and the stays left out for a NULL department.

    Returns (rows, invalid): stays whose current doctor row has no department
    cannot form a row and are reported instead.
    """
    month = month_start(month)
    lo, hi = key_of(month), key_of(next_month(month))
    stays = department_stays(fact_admission.filter((F.col("admission_date_key") >= lo) & (F.col("admission_date_key") < hi)), dim_doctor)
    invalid = stays.filter(F.col("department").isNull()).select("admission_id", "doctor_key")
    rows = _department_rows(stays.filter(F.col("department").isNotNull()).withColumn("metric_month", F.lit(month)),
                            ["department", "metric_month"], created)
    return rows, invalid


def department_performance_all_months(fact_admission: DataFrame, dim_doctor: DataFrame, first: date, last: date, created: datetime) -> DataFrame:
    """Department performance for every month from ``first`` to ``last`` in one aggregation."""
    adm = F.col("admission_date_key")
    stays = department_stays(fact_admission.filter(adm.between(key_of(month_start(first)), key_of(last))), dim_doctor)
    stays = stays.filter(F.col("department").isNotNull()).withColumn("metric_month", F.trunc(key_to_date(adm), "month"))
    return _department_rows(stays, ["department", "metric_month"], created)


def touched_months(fact_admission: DataFrame) -> DataFrame:
    """Each month in which a loaded stay was admitted, and when a load last inserted or updated one of its stays."""
    month = F.trunc(key_to_date("admission_date_key"), "month").alias("metric_month")
    return fact_admission.groupBy(month).agg(F.max("updated_date").alias("touched_at"))


def doctor_productivity(fact_admission: DataFrame, fact_procedure: DataFrame, month: date, created: datetime) -> DataFrame:
    """Per doctor and month: patients admitted, procedures performed, revenue, mean duration.

    Each fact is aggregated by doctor on its own and the two are joined on the
    doctor key; satisfaction has no source and stays NULL.
    """
    month = month_start(month)
    lo, hi = key_of(month), key_of(next_month(month))
    stays = fact_admission.filter((F.col("admission_date_key") >= lo) & (F.col("admission_date_key") < hi))
    procs = fact_procedure.filter((F.col("procedure_date_key") >= lo) & (F.col("procedure_date_key") < hi))
    by_stay = stays.groupBy(F.col("doctor_key").alias("k")).agg(
        F.count_distinct("patient_key").alias("total_patients"), F.sum("treatment_cost").alias("stay_revenue")
    )
    by_proc = procs.groupBy(F.col("performing_doctor_key").alias("k")).agg(
        F.count(F.lit(1)).alias("total_procedures"),
        F.sum("cost").alias("procedure_revenue"),
        exact_mean("duration_minutes", 2, "decimal(10,2)").alias("average_procedure_duration"),
    )
    j = by_stay.join(by_proc, "k", "full_outer").filter(F.col("k").isNotNull())
    return j.select(
        F.col("k").cast("long").alias("doctor_key"),
        F.lit(month).alias("metric_month"),
        F.coalesce("total_patients", F.lit(0)).cast("long").alias("total_patients"),
        F.coalesce("total_procedures", F.lit(0)).cast("long").alias("total_procedures"),
        (F.coalesce("stay_revenue", F.lit(Decimal("0.00"))) + F.coalesce("procedure_revenue", F.lit(Decimal("0.00")))).cast("decimal(15,2)").alias("total_revenue"),
        "average_procedure_duration",
        F.lit(None).cast("decimal(3,2)").alias("patient_satisfaction_score"),
        ts_lit(created).alias("created_date"),
    )


# ------------------------------------------------------------------- reports
def occupancy_trends(fact_admission: DataFrame, calendar: Calendar, as_of: datetime, corrected: bool = False) -> DataFrame:
    """Per calendar day from 30 days back: open stays, admissions and mean stay.

    By default a day pairs with the stays admitted on it, so occupancy counts
    only those still open, and a day without stays counts 1.  ``corrected``
    counts the stays open at the end of each day instead.
    """
    spark = fact_admission.sparkSession
    first = trailing_first_day(as_of, 30, "day")
    days = calendar_lookup(calendar, spark).filter(F.col("full_date") >= F.lit(first)).select("date_key", "full_date", "day_name")
    adm = F.col("admission_date_key")
    per_day = fact_admission.filter(adm >= key_of(first)).groupBy(adm.alias("__k")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("discharge_date_key").isNull()).alias("n_open"),
        exact_mean("length_of_stay_days", 6, "decimal(38,6)").alias("avg_length_of_stay"),
    )
    j = days.join(per_day, days["date_key"] == per_day["__k"], "left")
    if corrected:
        open_at_end = _open_at_end_of_day(fact_admission, calendar, first)
        j = j.join(open_at_end, "date_key", "left")
        occupancy = F.coalesce(F.col("open_stays"), F.lit(0))
    else:
        occupancy = F.when(F.col("n").isNull(), F.lit(1)).otherwise(F.col("n_open"))
    return j.select(
        "full_date", "day_name", occupancy.cast("long").alias("current_occupancy"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_admissions"), "avg_length_of_stay",
    )


def _open_at_end_of_day(fact_admission: DataFrame, calendar: Calendar, first: date) -> DataFrame:
    """date_key and the stays admitted by that day and not discharged by its end."""
    spark = fact_admission.sparkSession
    adm, dis = F.col("admission_date_key"), F.col("discharge_date_key")
    start_key = calendar.start_key
    opens = fact_admission.filter(dis.isNull() | (dis > adm)).select(F.greatest(adm, F.lit(start_key)).alias("date_key"), F.lit(1).alias("d"))
    closes = fact_admission.filter(dis.isNotNull() & (dis > adm)).select(F.greatest(dis, F.lit(start_key)).alias("date_key"), F.lit(-1).alias("d"))
    events = opens.unionByName(closes).groupBy("date_key").agg(F.sum("d").alias("d"))
    days = calendar_lookup(calendar, spark).select("date_key")
    running = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spine = days.join(events, "date_key", "left").na.fill(0, ["d"])
    return spine.select("date_key", F.sum("d").over(running).alias("open_stays")).filter(F.col("date_key") >= key_of(first))


def department_revenue(
    fact_admission: DataFrame, fact_procedure: DataFrame, dim_doctor: DataFrame, dim_patient: DataFrame,
    as_of: datetime, corrected: bool = False,
) -> DataFrame:
    """Revenue per department for stays admitted in the last three months.

    By default each stay repeats once per procedure, as the original view's
    join does; ``corrected`` counts each stay once, patients as people and
    places a stay under its doctor's current department.
    """
    first = trailing_first_day(as_of, 3, "month")
    stays = fact_admission.filter(F.col("admission_date_key") >= key_of(first))
    fact_procedure = fact_procedure.join(stays.select("admission_key"), "admission_key", "left_semi")
    if corrected:
        any_doc = dim_doctor.select(F.col("doctor_key").alias("__dk"), F.col("doctor_id").alias("__did"))
        cur_doc = current_rows(dim_doctor).select(F.col("doctor_id").alias("__cid"), "department")
        pats = dim_patient.select(F.col("patient_key").alias("__pk"), F.col("patient_id").alias("__pid"))
        stays = (
            stays.join(any_doc, stays["doctor_key"] == any_doc["__dk"])
            .join(cur_doc, F.col("__did") == cur_doc["__cid"])
            .join(pats, stays["patient_key"] == pats["__pk"], "left")
        )
        j = _with_procedures(stays, fact_procedure)
        agg = j.groupBy("department").agg(
            F.count_distinct("__pid").alias("unique_patients"),
            F.count(F.lit(1)).alias("total_admissions"),
            F.sum("treatment_cost").cast("decimal(15,2)").alias("total_revenue"),
            exact_mean("treatment_cost", 6, "decimal(38,6)").alias("avg_revenue_per_admission"),
            F.sum("procedure_cost").cast("decimal(15,2)").alias("procedure_revenue"),
            F.sum("n_procedures").alias("total_procedures"),
        )
    else:
        j = _with_procedures(department_stays(stays, dim_doctor), fact_procedure)
        w = F.col("__w")
        agg = j.groupBy("department").agg(
            F.count_distinct("patient_key").alias("unique_patients"),
            F.sum(w).alias("total_admissions"),
            F.sum(F.col("treatment_cost") * w).cast("decimal(15,2)").alias("total_revenue"),
            weighted_mean("treatment_cost", w, 6, "decimal(38,6)").alias("avg_revenue_per_admission"),
            F.sum("procedure_cost").cast("decimal(15,2)").alias("procedure_revenue"),
            F.sum("n_procedures").alias("total_procedures"),
        )
    return agg.select(
        "department", F.col("unique_patients").cast("long"), F.col("total_admissions").cast("long"), "total_revenue",
        "avg_revenue_per_admission", "procedure_revenue", F.col("total_procedures").cast("long"),
    )


def procedure_groups(fact_procedure: DataFrame, as_of: datetime, months: int = 6) -> DataFrame:
    """Measures per procedure name and code over the trailing months."""
    first = trailing_first_day(as_of, months, "month")
    recent = fact_procedure.filter(F.col("procedure_date_key") >= key_of(first))
    return recent.groupBy("procedure_name", "procedure_code").agg(
        F.count(F.lit(1)).cast("long").alias("procedure_count"),
        F.sum("cost").cast("decimal(15,2)").alias("total_revenue"),
        exact_mean("cost", 6, "decimal(38,6)").alias("avg_cost"),
        truncated_mean("duration_minutes").alias("avg_duration_minutes"),
        F.count_distinct("performing_doctor_key").cast("long").alias("doctors_performing"),
    )


def top_procedures(fact_procedure: DataFrame, as_of: datetime, k: int | None = 10, min_count: int | None = None) -> DataFrame:
    """Procedure groups by revenue; the top ``k`` (ties by name, then code), or all with ``min_count``."""
    groups = procedure_groups(fact_procedure, as_of)
    if min_count is not None:
        groups = groups.filter(F.col("procedure_count") >= min_count)
    if k is None:
        return groups
    return groups.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("procedure_name").asc_nulls_first(), F.col("procedure_code").asc_nulls_first()
    ).limit(k)


def age_band(age: F.Column, corrected: bool) -> F.Column:
    """Under 18, 18-30, 31-50, 51-70, 70+; NULL is 70+ unless ``corrected`` (Unknown)."""
    band = (
        F.when(age < 18, "Under 18").when(age.between(18, 30), "18-30").when(age.between(31, 50), "31-50").when(age.between(51, 70), "51-70")
    )
    if corrected:
        return F.when(age.isNull(), "Unknown").otherwise(band.otherwise("70+"))
    return band.otherwise("70+")


def patient_demographics(dim_patient: DataFrame, fact_admission: DataFrame, as_of: datetime, corrected: bool = False) -> DataFrame:
    """Admitted patients by gender, age band, state and insurer.

    By default only stays tied to a current patient version count and age is a
    difference of years; ``corrected`` maps every version to the patient's
    current row and uses completed years.
    """
    attrs = ["gender", "state", "insurance_provider", "date_of_birth"]
    cur = current_rows(dim_patient)
    if corrected:
        versions = dim_patient.select(F.col("patient_key").alias("__pk"), F.col("patient_id").alias("__pid"))
        cur_attrs = cur.select(F.col("patient_id").alias("__cid"), *attrs)
        stays = fact_admission.select("patient_key", "treatment_cost")
        j = stays.join(versions, stays["patient_key"] == versions["__pk"]).join(cur_attrs, F.col("__pid") == cur_attrs["__cid"])
        age = completed_years("date_of_birth", as_of.date())
        who = F.col("__pid")
    else:
        pats = cur.select(F.col("patient_key").alias("__pk"), *attrs)
        stays = fact_admission.select("patient_key", "treatment_cost")
        j = pats.join(stays, pats["__pk"] == stays["patient_key"])
        age = F.lit(as_of.year) - F.year("date_of_birth")
        who = F.col("__pk")
    grouped = j.groupBy("gender", age_band(age, corrected).alias("age_group"), "state", "insurance_provider").agg(
        F.count_distinct(who).cast("long").alias("patient_count"),
        F.count(F.lit(1)).cast("long").alias("total_admissions"),
        exact_mean("treatment_cost", 6, "decimal(38,6)").alias("avg_treatment_cost"),
    )
    return grouped


def room_occupancy(fact_admission: DataFrame, first: date, last: date) -> DataFrame:
    """Occupants per room at the end of every day from ``first`` to ``last``.

    Each stay adds +1 on its admission day and -1 on a later discharge day; a
    running sum per room over the day spine gives the occupants.  The window
    is partitioned by room, so each partition has one row per day.
    """
    adm, dis = F.col("admission_date_key"), F.col("discharge_date_key")
    rooms_src = fact_admission.filter(F.col("room_number").isNotNull() & (F.col("room_number") != ""))
    valid = rooms_src.filter(adm.isNotNull() & (dis.isNull() | (dis > adm)) & (adm <= key_of(last)))
    opens = valid.select("room_number", F.greatest(key_to_date(adm), F.lit(first)).alias("day"), F.lit(1).alias("d"))
    closes = valid.filter(dis.isNotNull() & (dis <= key_of(last))).select(
        "room_number", F.greatest(key_to_date(dis), F.lit(first)).alias("day"), F.lit(-1).alias("d")
    )
    rooms = rooms_src.select("room_number").distinct()
    spine = rooms.select("room_number", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), F.lit(0).alias("d"))
    events = spine.unionByName(opens).unionByName(closes).groupBy("room_number", "day").agg(F.sum("d").alias("d"))
    running = Window.partitionBy("room_number").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.select("room_number", "day", F.sum("d").over(running).cast("long").alias("occupants")).filter(
        F.col("day") <= F.lit(last)
    )


def admission_star(
    fact_admission: DataFrame, fact_procedure: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame, calendar: Calendar
) -> DataFrame:
    """One denormalized row per loaded stay with its patient, doctor, calendar and procedures."""
    spark = fact_admission.sparkSession
    pats = dim_patient.select(F.col("patient_key").alias("__pk"), "patient_id", "gender", "state", "insurance_provider")
    docs = dim_doctor.select(F.col("doctor_key").alias("__dk"), "doctor_id", "department", "specialization")
    cal = calendar_lookup(calendar, spark).select(F.col("date_key").alias("__ck"), F.col("full_date").alias("admission_date"), "day_name", "month_name", "year")
    per_stay = procedures_per_stay(fact_procedure).withColumnRenamed("admission_key", "__ak")
    j = (
        fact_admission.join(pats, fact_admission["patient_key"] == pats["__pk"], "left")
        .join(docs, fact_admission["doctor_key"] == docs["__dk"], "left")
        .join(cal, fact_admission["admission_date_key"] == cal["__ck"], "left")
        .join(per_stay, fact_admission["admission_key"] == per_stay["__ak"], "left")
    )
    return j.select(
        "admission_id", "admission_type", "treatment_cost", "length_of_stay_days", "patient_id", "gender", "state",
        "insurance_provider", "doctor_id", "department", "specialization", "admission_date", "day_name", "month_name",
        "year", key_to_date("discharge_date_key").alias("discharge_date"),
        F.coalesce(F.col("n_procedures"), F.lit(0)).cast("long").alias("procedure_count"),
        F.col("procedure_cost").cast("decimal(20,2)").alias("procedure_cost"),
    )


def treated_stays(fact_admission: DataFrame, fact_procedure: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Each loaded stay by its business ids, with its doctor's department and how many procedures it has."""
    per_stay = procedures_per_stay(fact_procedure).select("admission_key", "n_procedures")
    # The counts come first: the texts of the dimensions are then not shuffled for them.
    stays = fact_admission.join(per_stay, "admission_key", "left").join(dim_patient.select("patient_key", "patient_id"), "patient_key", "left")
    stays = stays.join(dim_doctor.select("doctor_key", "doctor_id", "department"), "doctor_key", "left")
    return stays.select(
        "admission_id", "patient_id", "doctor_id", "department", "admission_type", "diagnosis_code", "treatment_cost",
        F.coalesce("n_procedures", F.lit(0)).cast("long").alias("procedure_count"))


def daily_revenue(fact_admission: DataFrame, spark: SparkSession, first: date, last: date) -> DataFrame:
    """Treatment cost of stays admitted per day, 0 for days without stays."""
    adm = F.col("admission_date_key")
    per_day = fact_admission.filter(adm.between(key_of(first), key_of(last))).groupBy(key_to_date(adm).alias("day")).agg(
        F.sum("treatment_cost").alias("revenue")
    )
    spine = Calendar(first, last).dim_date(spark).select(F.col("full_date").alias("day"))
    return spine.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("revenue"), F.lit(Decimal("0.00"))).cast("decimal(20,2)").alias("revenue")
    )


def readmission_rates(fact_admission: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame, days: int = 30) -> DataFrame:
    """Share of discharges per department and month whose patient is admitted again within ``days`` days.

    A return on the day of discharge does not count.  Admissions and discharges of
    a patient stand in one sequence, where a range window looks ahead from each
    discharge, so stays are never paired with each other.  A stay recorded as
    discharged before its own admission is not its own return.
    """
    people = dim_patient.select("patient_key", "patient_id")
    doctors = dim_doctor.select("doctor_key", "department")
    stays = fact_admission.select(
        "patient_key", "doctor_key",
        F.unix_date(key_to_date("admission_date_key")).alias("admitted"), F.unix_date(key_to_date("discharge_date_key")).alias("discharged"),
    ).join(people, "patient_key").select("patient_id", "doctor_key", "admitted", "discharged")
    arrivals = stays.select("patient_id", F.col("admitted").alias("day"), F.lit(1).alias("arrival"))
    leavings = stays.filter(F.col("discharged").isNotNull()).withColumn("day", F.col("discharged"))
    ahead = Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, days)
    own = F.when(F.col("admitted").between(F.col("day") + 1, F.col("day") + days), 1).otherwise(0)
    events = arrivals.unionByName(leavings, allowMissingColumns=True).withColumn("returns", F.count("arrival").over(ahead) - own)
    left = events.filter(F.col("arrival").isNull()).join(doctors, "doctor_key", "left")
    month = F.trunc(F.date_from_unix_date("day"), "month")
    return left.groupBy("department", month.alias("discharge_month")).agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if(F.col("returns") > 0).alias("readmitted")
    ).withColumn("readmission_rate", F.col("readmitted") / F.col("discharges"))


def shift_workload(fact_admission: DataFrame, fact_procedure: DataFrame, calendar: Calendar) -> DataFrame:
    """Admissions, discharges and procedures per weekday and shift, empty shifts included.

    Each fact is counted per day and quarter-hour before it meets the calendar.
    """
    spark = fact_admission.sparkSession
    kinds = {"admissions": (fact_admission, "admission"), "discharges": (fact_admission, "discharge"), "procedures": (fact_procedure, "procedure")}
    shifts = dim_time(spark).select("time_key", "shift")
    week = calendar.dim_date(spark).select("day_name").distinct()
    out = week.select("day_name", F.explode(F.array(*[F.lit(s) for s in ("Day", "Evening", "Night")])).alias("shift"))
    out = out.select("*", *[F.lit(0).alias(k) for k in kinds])
    for kind, (fact, prefix) in kinds.items():
        slots = fact.groupBy(F.col(f"{prefix}_date_key").alias("date_key"), F.col(f"{prefix}_time_key").alias("time_key")).agg(F.count(F.lit(1)).alias("n"))
        placed = slots.join(calendar_lookup(calendar, spark), "date_key").join(shifts, "time_key")
        out = out.unionByName(placed.select("day_name", "shift", *[(F.col("n") if k == kind else F.lit(0)).alias(k) for k in kinds]))
    return out.groupBy("day_name", "shift").agg(*[F.sum(k).cast("long").alias(k) for k in kinds])


def file_lineage(staged: DataFrame, loaded: DataFrame, feed: str, key: str) -> DataFrame:
    """Per delivered file of a feed, what became of its rows.

    A row has no key, or another row of its key was kept (of exact repeats one is),
    or it was kept and stands in the warehouse table ``loaded``, or was rejected.
    """
    files = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_rows"), F.count_if(F.col(key).isNull()).alias("null_key"))
    here = loaded.select(F.col(key).alias("__id")).distinct().withColumn("__loaded", F.lit(True))
    kept = latest_per_key(staged, key).select(F.col(key).alias("__id"), "source_file").join(here, "__id", "left")
    fates = kept.groupBy(F.col("source_file").alias("__file")).agg(F.count(F.lit(1)).alias("kept"), F.count("__loaded").alias("loaded"))
    j = files.join(fates, files["source_file"].eqNullSafe(fates["__file"]), "left").na.fill(0, ["kept", "loaded"])
    return j.select(
        F.lit(feed).alias("table_name"), "source_file", "staged_rows", "null_key",
        (F.col("staged_rows") - F.col("null_key") - F.col("kept")).alias("superseded"),
        (F.col("kept") - F.col("loaded")).alias("rejected"), "loaded",
    )


def retried_rejects(rejects: DataFrame, feed: str, key: str, first: datetime, last: datetime) -> DataFrame:
    """Each id rejected by the run at ``first``, and whether the run at ``last``, which retried it, loaded it.

    A retried id that the later run did not reject again is in the fact.
    """
    def reasons(run: datetime, name: str) -> DataFrame:
        return rejects.filter((F.col("run_at") == ts_lit(run)) & F.col(key).isNotNull()).select(F.col(key).alias("record_id"), F.col("reason").alias(name))

    both = reasons(first, "first_reason").join(reasons(last, "last_reason"), "record_id", "left")
    status = F.when(F.col("last_reason").isNull(), "loaded").otherwise("rejected")
    return both.select(F.lit(feed).alias("table_name"), "record_id", "first_reason", status.alias("status"), "last_reason")


def stay_cube(fact_admission: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Stays, patients, cost and claims by department, month, admission type and insurer, with all subtotals.

    ``totalled`` names the labels that a row sums over, so that they are not
    taken for stays without that label.  Stays are reduced to one row per
    patient and labels before they are repeated for the sixteen groupings.
    """
    labels = ["department", "admission_month", "admission_type", "insurance_provider"]
    patients = dim_patient.select("patient_key", "patient_id", "insurance_provider")
    stays = fact_admission.join(patients, "patient_key", "left").join(dim_doctor.select("doctor_key", "department"), "doctor_key", "left")
    stays = stays.withColumn("admission_month", F.trunc(key_to_date("admission_date_key"), "month"))
    by_patient = stays.groupBy(*labels, "patient_id").agg(
        F.count("*").alias("n"), F.sum("treatment_cost").alias("cost"), F.sum("insurance_claim_amount").alias("claims"))
    return by_patient.cube(*labels).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 1, F.lit(c)) for c in labels]).alias("totalled"),
        F.sum("n").alias("stays"), F.count_distinct("patient_id").alias("patients"),
        F.sum("cost").cast("decimal(20,2)").alias("treatment_cost"), F.sum("claims").cast("decimal(20,2)").alias("insurance_claims"),
    ).select("totalled", *labels, "stays", "patients", "treatment_cost", "insurance_claims")
