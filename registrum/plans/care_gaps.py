"""Care gaps and safety actions: foot checks, asthma care, valproate, programme pathways.

The clinical rules are data: each job names the code clusters it reads, and a
cluster that the code set does not hold simply matches no events.  Evidence is
reduced to one row per person (or person and date) with conditional
aggregates before any join, so every join is keyed on ``person_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrum.functions.ages import calendar_year_age
from registrum.functions.dates import lit_date, months_back
from registrum.operators.terminology import cluster_codes
from registrum.plans.context import AS_OF, as_context

# ----------------------------------------------------------------------------- foot checks

# Clusters of diabetic foot evidence: examination codes (laterality read from the
# code description), unsuitable and declined codes, and absent or amputated feet.
FOOT_CLUSTERS = {
    "exam": "FOOTEXAM_COD", "unsuitable": "FEPU_COD", "declined": "FEDEC_COD",
    "left_absent": "CONABL_COD", "right_absent": "CONABR_COD",
    "left_amputated": "AMPL_COD", "right_amputated": "AMPR_COD",
}


def coded_with_description(ctx, clusters: list[str]) -> DataFrame:
    """Coded events with the code's description from the code set (one per cluster and code)."""
    desc = (ctx.codes(programmes=True)
            .select(F.upper(F.trim("cluster_id")).alias("cluster_id"), "code", "code_description")
            .filter(F.col("cluster_id").isin(clusters))
            .groupBy("cluster_id", "code").agg(F.min("code_description").alias("code_description")))
    ev = ctx.coded(clusters, programmes=True)
    return ev.join(desc, (ev["cluster_id"] == desc["cluster_id"])
                   & (ev["mapped_concept_code"] == desc["code"])) \
        .select(ev["*"], F.lower(desc["code_description"]).alias("description"))


def _feet_named(description: Column) -> Column:
    """The feet an examination covers: those its description names, or both when it names none."""
    both = F.array(F.lit("left"), F.lit("right"))
    named = F.filter(both, lambda foot: description.contains(foot))
    return F.when((F.size(named) > 0) & ~description.rlike("townson.*scale"), named).otherwise(both)


def foot_check_status(spark, base=None, as_of: str = AS_OF, clusters: dict | None = None
                      ) -> DataFrame:
    """Foot check completeness in the 12 months to ``as_of`` for the diabetes register.

    A day's check is ``complete`` when every foot the person has was examined,
    else ``partial``; a foot recorded absent or amputated at any time needs no
    examination.  Examinations on a day with a declined or unsuitable code do
    not count.  A person takes their best day: complete, partial, declined,
    unsuitable, and ``not_done`` without any.
    """
    from registrum.plans.registers import diabetes_register

    ctx = as_context(spark, base)
    cl = {**FOOT_CLUSTERS, **(clusters or {})}
    ev = coded_with_description(ctx, list(cl.values()))
    day = ["person_id", "event_date"]

    def lost(foot: str) -> Column:
        return F.col("cluster_id").isin(cl[f"{foot}_absent"], cl[f"{foot}_amputated"])

    needless = (ev.withColumn("foot", F.when(lost("left"), "left").when(lost("right"), "right"))
                .groupBy("person_id").agg(F.collect_set("foot").alias("lost_feet")))
    recent = ev.filter(F.col("event_date").between(months_back(as_of, 12), lit_date(as_of)))
    refused = recent.filter(F.col("cluster_id").isin(cl["declined"], cl["unsuitable"])).select(
        *day, F.when(F.col("cluster_id") == cl["declined"], "declined").otherwise("unsuitable").alias("status"))
    examined = (recent.filter(F.col("cluster_id") == cl["exam"]).join(refused, day, "left_anti")
                .select(*day, F.explode(_feet_named(F.coalesce("description", F.lit("")))).alias("foot"))
                .groupBy(*day).agg(F.collect_set("foot").alias("feet")).join(needless, "person_id"))
    accounted = F.size(F.array_union("feet", "lost_feet"))
    days = examined.select(*day, F.when(accounted == 2, "complete").otherwise("partial").alias("status"), "feet")
    days = days.unionByName(refused, allowMissingColumns=True)
    order = F.array(*[F.lit(x) for x in ("unsuitable", "declined", "partial", "complete")])
    best = days.groupBy("person_id").agg(
        F.max_by(F.struct("status", F.col("event_date").alias("check_date")),
                 F.struct(F.array_position(order, F.col("status")), "event_date")).alias("best"),
        *[F.max(F.when(F.array_contains("feet", foot), F.col("event_date"))).alias(f"{foot}_check_date")
          for foot in ("left", "right")])
    reg = diabetes_register(ctx, as_of=as_of).filter("on_register").select("person_id")
    status = F.coalesce("best.status", F.lit("not_done"))
    return reg.join(best, "person_id", "left").select(
        "person_id", status.alias("status"), "best.check_date", "left_check_date", "right_check_date",
        (status == "complete").alias("is_complete"))


# ----------------------------------------------------------------------------- asthma gaps

# Asthma care evidence: objective diagnostic tests (spirometry, FeNO, peak flow
# variability), control reviews, and reliever inhalers; relievers are also
# recognised by BNF prefix (selective beta-2 agonists), preventers by the
# inhaled corticosteroid prefix.
ASTHMA_GAP_CLUSTERS = {"test": "AST_TEST", "review": "AST_REVIEW", "reliever": "AST_RELIEVER_DRUG"}
RELIEVER_BNF_PREFIXES = ("0301011",)
PREVENTER_BNF_PREFIXES = ("0302",)


def _bnf_starts(prefixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.coalesce(F.col("bnf_code").startswith(p), F.lit(False))
    return cond


def asthma_care_gaps(spark, base=None, as_of: str = AS_OF, test_window=(-93, 186),
                     diagnosed_from: str = "2006-04-01") -> DataFrame:
    """Care gaps for people on the asthma register at ``as_of``.

    * diagnosis_without_test: first diagnosis on or after ``diagnosed_from``
      with no objective test from 93 days before to 186 days after it;
    * no_review_12m: no control review in the last 12 months;
    * reliever_only_12m: relievers issued but no preventer in 12 months;
    * relievers_3_plus_12m: three or more reliever issues in 12 months.
    """
    from registrum.plans.registers import asthma_register

    ctx = as_context(spark, base)
    ref, since = lit_date(as_of), months_back(as_of, 12)
    reg = asthma_register(ctx, as_of=as_of).filter("on_register").select("person_id")
    dx = (ctx.coded(["AST_DX"]).filter(F.col("event_date") <= ref)
          .groupBy("person_id").agg(F.min("event_date").alias("first_diagnosis")))
    tests = ctx.coded([ASTHMA_GAP_CLUSTERS["test"]], programmes=True).select("person_id",
                                                           F.col("event_date").alias("test_date"))
    tested = (dx.join(tests, "person_id")
              .filter(F.col("test_date").between(F.date_add("first_diagnosis", test_window[0]),
                                                 F.date_add("first_diagnosis", test_window[1])))
              .select("person_id").distinct().withColumn("tested", F.lit(True)))
    review = (ctx.coded([ASTHMA_GAP_CLUSTERS["review"]], programmes=True)
              .filter(F.col("event_date").between(since, ref))
              .groupBy("person_id").agg(F.max("event_date").alias("latest_review")))
    reliever_codes = cluster_codes(ctx.codes(programmes=True), [ASTHMA_GAP_CLUSTERS["reliever"]]) \
        .select(F.col("code").alias("mapped_concept_code")).withColumn("_rc", F.lit(True))
    orders = (ctx.staged_orders.filter(F.col("order_date").between(since, ref))
              .join(reliever_codes, "mapped_concept_code", "left"))
    is_rel = F.coalesce(F.col("_rc"), F.lit(False)) | _bnf_starts(RELIEVER_BNF_PREFIXES)
    rx = orders.groupBy("person_id").agg(
        F.count_if(is_rel).alias("relievers_12m"),
        F.count_if(_bnf_starts(PREVENTER_BNF_PREFIXES)).alias("preventers_12m"))
    out = (reg.join(dx, "person_id", "left").join(tested, "person_id", "left")
           .join(review, "person_id", "left").join(rx, "person_id", "left"))
    rel = F.coalesce(F.col("relievers_12m"), F.lit(0))
    prev = F.coalesce(F.col("preventers_12m"), F.lit(0))
    gaps = {
        "diagnosis_without_test": (F.col("first_diagnosis") >= lit_date(diagnosed_from))
        & ~F.coalesce(F.col("tested"), F.lit(False)),
        "no_review_12m": F.col("latest_review").isNull(),
        "reliever_only_12m": (rel > 0) & (prev == 0),
        "relievers_3_plus_12m": rel >= 3,
    }
    flags = [F.coalesce(c, F.lit(False)).alias(n) for n, c in gaps.items()]
    return out.select("person_id", "first_diagnosis", "latest_review",
                      rel.cast("long").alias("relievers_12m"),
                      prev.cast("long").alias("preventers_12m"), *flags) \
        .withColumn("n_gaps", sum(F.col(n).cast("int") for n in gaps).cast("int"))


# ----------------------------------------------------------------------------- valproate

# Valproate safety evidence: the drug cluster, annual risk acknowledgement forms,
# pregnancy prevention programme, specialist reviews, and codes that rule out
# pregnancy permanently (for example after hysterectomy).
VALPROATE_CLUSTERS = {
    "drug": "VALPROATE_DRUG", "araf": "VALP_ARAF", "ppp": "VALP_PPP",
    "review": "VALP_REVIEW", "no_pregnancy_risk": "VALP_PREG_NA",
}

# Actions in priority order (1 is the most urgent).
VALPROATE_ACTIONS = (
    (1, "urgent_review_pregnant"),
    (2, "annual_risk_acknowledgement_missing"),
    (3, "pregnancy_prevention_not_recorded"),
    (4, "specialist_review_overdue"),
    (5, "no_action"),
)


def valproate_safety_actions(spark, base=None, as_of: str = AS_OF, exposure_months: int = 12,
                             clusters: dict | None = None) -> DataFrame:
    """Priority action per person issued valproate in the last ``exposure_months``.

    Women aged 12 to 55 without a code ruling out pregnancy are of
    child-bearing potential.  A pregnancy alert is raised when such a woman
    has a pregnancy code in the last nine months later than any delivery
    code.  The action is the first that applies: urgent review when pregnant;
    a missing annual risk acknowledgement or pregnancy prevention record for
    women of child-bearing potential; a specialist review older than 12
    months; otherwise none.
    """
    from registrum.plans.identity import golden_demographics

    ctx = as_context(spark, base)
    cl = {**VALPROATE_CLUSTERS, **(clusters or {})}
    ref, since = lit_date(as_of), months_back(as_of, exposure_months)
    exposed = (ctx.drug_orders([cl["drug"]], programmes=True).filter(F.col("order_date").between(since, ref))
               .groupBy("person_id").agg(F.max("order_date").alias("latest_issue"),
                                         F.count_distinct("id").alias("issues")))
    ev = ctx.coded([cl["araf"], cl["ppp"], cl["review"], cl["no_pregnancy_risk"], "PREG", "DELIV"], programmes=True) \
        .filter(F.col("event_date") <= ref)

    def latest_of(cluster: str) -> Column:
        return F.max(F.when(F.col("cluster_id") == cluster, F.col("event_date")))

    evidence = ev.groupBy("person_id").agg(
        latest_of(cl["araf"]).alias("latest_araf"), latest_of(cl["ppp"]).alias("latest_ppp"),
        latest_of(cl["review"]).alias("latest_review"),
        latest_of(cl["no_pregnancy_risk"]).alias("_no_risk"),
        latest_of("PREG").alias("_preg"), latest_of("DELIV").alias("_deliv"))
    demo = golden_demographics(ctx, as_of=as_of).select(
        "person_id", "gender", calendar_year_age(F.col("birth_year"), as_of).alias("age"))
    out = exposed.join(demo, "person_id", "left").join(evidence, "person_id", "left")
    cbp = (F.coalesce(F.col("gender"), F.lit("U")) != "M") & F.col("age").between(12, 55) \
        & F.col("_no_risk").isNull()
    cbp = F.coalesce(cbp, F.lit(False))
    pregnant = cbp & F.coalesce((F.col("_preg") >= months_back(as_of, 9))
                                & (F.col("_deliv").isNull() | (F.col("_preg") > F.col("_deliv"))),
                                F.lit(False))
    one_year = months_back(as_of, 12)
    priority = (F.when(pregnant, 1)
                .when(cbp & (F.col("latest_araf").isNull() | (F.col("latest_araf") < one_year)), 2)
                .when(cbp & F.col("latest_ppp").isNull(), 3)
                .when(F.col("latest_review").isNull() | (F.col("latest_review") < one_year), 4)
                .otherwise(5))
    names = F.create_map(*[x for p, a in VALPROATE_ACTIONS for x in (F.lit(p), F.lit(a))])
    return out.select("person_id", "gender", "age", "latest_issue", "issues",
                      cbp.alias("childbearing_potential"), pregnant.alias("pregnancy_alert"),
                      "latest_araf", "latest_ppp", "latest_review",
                      priority.alias("priority"), names[priority].alias("action"))


# ----------------------------------------------------------------------------- pathways


@dataclass(frozen=True)
class Programme:
    """A programme's stages in order, each a code cluster, plus a decline cluster."""

    name: str
    stages: tuple[tuple[str, str], ...]
    declined: str


# Prevention and rehabilitation programmes and the cluster of each stage.
PROGRAMMES = (
    Programme("diabetes_prevention", (("referred", "NDPP_REF"), ("started", "NDPP_START"),
                                      ("completed", "NDPP_COMPL")), "NDPP_DECL"),
    Programme("cardiac_rehabilitation", (("referred", "CR_REF"), ("assessed", "CR_ASSESS"),
                                         ("started", "CR_START"), ("completed", "CR_COMPL")),
              "CR_DECL"),
    Programme("pulmonary_rehabilitation", (("referred", "PR_REF"), ("assessed", "PR_ASSESS"),
                                           ("started", "PR_START"), ("completed", "PR_COMPL")),
              "PR_DECL"),
)


def programme_pathway_progress(spark, base=None, as_of: str = AS_OF,
                               programmes: tuple[Programme, ...] = PROGRAMMES) -> DataFrame:
    """Furthest stage reached per person and programme, with next action and gaps.

    The first date of each stage is taken; the furthest stage is the highest
    stage reached.  ``skipped_stages`` lists earlier stages with no code;
    ``days_between_stages`` holds the days from each reached stage to the next
    reached one, in stage order.  A decline after the furthest stage closes
    the pathway; a completed pathway needs no action.
    """
    ctx = as_context(spark, base)
    rows = []
    for p in programmes:
        for i, (stage, cluster) in enumerate(p.stages, start=1):
            rows.append((cluster, p.name, stage, i))
        rows.append((p.declined, p.name, "declined", 0))
    lookup = F.create_map(*[x for c, prog, stage, i in rows for x in (
        F.lit(c), F.struct(F.lit(prog).alias("programme"), F.lit(stage).alias("stage"),
                           F.lit(i).alias("stage_number")))])
    ev = ctx.coded([r[0] for r in rows], programmes=True).filter(F.col("event_date") <= lit_date(as_of))
    ev = ev.withColumn("s", lookup[F.col("cluster_id")]).select("person_id", "event_date", "s.*")
    firsts = ev.groupBy("person_id", "programme", "stage", "stage_number").agg(
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
    per = firsts.groupBy("person_id", "programme").agg(
        F.array_sort(F.collect_list(F.when(F.col("stage_number") > 0, F.struct(
            "stage_number", "stage", "first_date")))).alias("reached"),
        F.max(F.when(F.col("stage_number") == 0, F.col("last_date"))).alias("declined_date"))
    per = per.filter(F.size("reached") > 0)
    names = F.create_map(*[x for p in programmes for x in (
        F.lit(p.name), F.array(*[F.lit(s) for s, _ in p.stages]))])
    all_stages = names[F.col("programme")]
    furthest = F.element_at("reached", -1)
    reached_names = F.transform("reached", lambda r: r["stage"])
    n_stages = F.size(all_stages)
    skipped = F.filter(F.slice(all_stages, 1, furthest["stage_number"]),
                       lambda s: ~F.array_contains(reached_names, s))
    gaps = F.transform(F.sequence(F.lit(2), F.greatest(F.size("reached"), F.lit(2))),
                       lambda i: F.datediff(F.element_at("reached", i)["first_date"],
                                            F.element_at("reached", i - 1)["first_date"]))
    gaps = F.when(F.size("reached") > 1, gaps).otherwise(F.array().cast("array<int>"))
    nxt = F.element_at(all_stages, furthest["stage_number"] + 1)
    closed = F.col("declined_date").isNotNull() & (F.col("declined_date") >= furthest["first_date"])
    action = (F.when(furthest["stage_number"] == n_stages, "none_completed")
              .when(closed, "none_declined")
              .otherwise(F.concat(F.lit("await_"), nxt)))
    return per.select(
        "person_id", "programme", furthest["stage"].alias("furthest_stage"),
        furthest["stage_number"].alias("furthest_stage_number"),
        furthest["first_date"].alias("furthest_stage_date"), action.alias("next_action"),
        skipped.alias("skipped_stages"), gaps.alias("days_between_stages"), "declined_date")


# Programme referral events: the cluster of each status per programme, and the
# order in which statuses win when several are coded on one date.
PROGRAMME_EVENT_CLUSTERS = {
    "NDPP_OFFER": ("diabetes_prevention", "offered"),
    "NDPP_DECL": ("diabetes_prevention", "declined"),
    "NDPP_START": ("diabetes_prevention", "attended"),
    "NDPP_UNS": ("diabetes_prevention", "unsuitable"),
    "PR_OFFER": ("pulmonary_rehabilitation", "offered"),
    "PR_DECL": ("pulmonary_rehabilitation", "declined"),
    "PR_START": ("pulmonary_rehabilitation", "attended"),
    "PR_UNS": ("pulmonary_rehabilitation", "unsuitable"),
}
EVENT_STATUS_PRIORITY = ("attended", "declined", "unsuitable", "offered")


def programme_events(spark, base=None, as_of: str = AS_OF,
                     clusters: dict[str, tuple[str, str]] = PROGRAMME_EVENT_CLUSTERS,
                     priority: tuple[str, ...] = EVENT_STATUS_PRIORITY) -> DataFrame:
    """One programme event per person, programme and date, with its status.

    Offered, declined, attended and unsuitable codes are read from their
    clusters; when several are coded for one programme on one date, the
    status earliest in ``priority`` wins.  ``n_codes`` counts the codes
    folded into the event.
    """
    ctx = as_context(spark, base)
    lookup = F.create_map(*[x for c, (prog, status) in clusters.items() for x in (
        F.lit(c), F.struct(F.lit(prog).alias("programme"), F.lit(status).alias("status")))])
    rank = F.create_map(*[x for i, s in enumerate(priority) for x in (F.lit(s), F.lit(i))])
    ev = (ctx.coded(list(clusters), programmes=True).filter(F.col("event_date") <= lit_date(as_of))
          .withColumn("s", lookup[F.col("cluster_id")])
          .select("person_id", "event_date", "s.programme", "s.status"))
    return ev.groupBy("person_id", "programme", "event_date").agg(
        F.min_by("status", rank[F.col("status")]).alias("status"),
        F.count(F.lit(1)).alias("n_codes"))
