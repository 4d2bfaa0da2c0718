"""Point-in-time disease registers.

Every register follows the same plan: match the clusters it needs in one pass
over the live events, reduce to one row per person with a conditional
``max`` per role (diagnosis, resolution, subtype, ...), then apply the rule as
column expressions.  Only evidence dated on or before ``as_of`` is seen, and
age is the calendar-year difference used by the national register rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrum.functions.ages import calendar_year_age
from registrum.functions.dates import end_of_day, lit_date, lit_ts, months_back
from registrum.plans.context import AS_OF, as_context
from registrum.plans.identity import golden_demographics


@dataclass(frozen=True)
class UnresolvedSpec:
    """A register where the latest diagnosis must follow the latest resolution."""

    name: str
    diagnosis: str
    resolution: str
    min_age: int | None = None
    diagnosed_from: str | None = None
    tie_keeps: bool = False


UNRESOLVED_REGISTERS = (
    UnresolvedSpec("af", "AF_DX", "AF_RES"),
    UnresolvedSpec("hf", "HF_DX", "HF_RES"),
    UnresolvedSpec("hyp", "HYP_DX", "HYP_RES", min_age=18),
    UnresolvedSpec("dep", "DEP_DX", "DEP_RES", min_age=18, diagnosed_from="2006-04-01"),
    UnresolvedSpec("pall", "PALL_DX", "PALL_NI", diagnosed_from="2008-04-01", tie_keeps=True),
)

EVER_REGISTERS = {"chd": "CHD_DX", "stroke": "STROKE_DX", "dementia": "DEM_DX"}


def role_latest(ctx, roles: dict[str, list[str]], as_of: str, time_col: str = "clinical_ts"
                ) -> DataFrame:
    """Per person, the latest ``time_col`` of each role's clusters up to ``as_of``.

    Roles map a column name to cluster ids.  One scan and one aggregate.
    """
    clusters = sorted({c for cs in roles.values() for c in cs})
    ev = ctx.coded(clusters).filter(F.col("clinical_ts") <= end_of_day(as_of))
    aggs = [F.max(F.when(F.col("cluster_id").isin(cs), F.col(time_col))).alias(role)
            for role, cs in roles.items()]
    return ev.groupBy("person_id").agg(*aggs)


def _age(ctx, as_of: str) -> DataFrame:
    return ctx.memo(("calendar_age", as_of), lambda: golden_demographics(ctx, as_of=as_of).select(
        "person_id", calendar_year_age(F.col("birth_year"), as_of).alias("age")))


def _after(d, r, tie_keeps: bool = False):
    """Latest diagnosis after latest resolution (or no resolution)."""
    return r.isNull() | ((d >= r) if tie_keeps else (d > r))


def diabetes_rule(d, r, age):
    """On the diabetes register: an unresolved diagnosis at age 17 or over."""
    return d.isNotNull() & _after(d, r) & (age >= 17)


def unresolved_rule(spec: UnresolvedSpec, d, r, age):
    """On an unresolved-type register under ``spec``."""
    on = d.isNotNull() & _after(d, r, spec.tie_keeps)
    if spec.min_age is not None:
        on = on & (age >= spec.min_age)
    if spec.diagnosed_from is not None:
        on = on & (d >= lit_ts(f"{spec.diagnosed_from}T00:00:00"))
    return on


def asthma_rule(d, r, age, recent_drug):
    """On the asthma register: unresolved asthma, age 6 or over, an inhaler in 12 months."""
    return d.isNotNull() & _after(d, r) & (age >= 6) & F.coalesce(recent_drug, F.lit(False))


def ckd_rule(d, stage_1_2, r, age):
    """On the CKD register: latest stage 3-5 code after any stage 1-2 code and resolution."""
    return d.isNotNull() & _after(d, stage_1_2) & _after(d, r) & (age >= 18)


def asthma_drugs(ctx, as_of: str) -> DataFrame:
    """Per person, the latest asthma drug issue and whether one falls in the last 12 months."""
    ref = lit_date(as_of)
    return ctx.memo(("asthma_drugs", as_of), lambda: (
        ctx.drug_orders(["AST_DRUG"]).filter(F.col("order_date") <= ref)
        .groupBy("person_id").agg(
            F.max("order_date").alias("latest_drug_date"),
            F.bool_or(F.col("order_date") >= months_back(as_of, 12)).alias("recent_drug"))))


def diabetes_register(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Unresolved diabetes, age 17+, type from the later subtype code (type 1 on a tie)."""
    ctx = as_context(spark, base)
    ev = role_latest(ctx, {"latest_diagnosis": ["DIAB_DX"], "latest_resolved": ["DIAB_RES"],
                           "t1": ["DIAB_T1"], "t2": ["DIAB_T2"]}, as_of)
    ev = ev.filter(F.col("latest_diagnosis").isNotNull()).join(_age(ctx, as_of), "person_id", "left")
    on = diabetes_rule(F.col("latest_diagnosis"), F.col("latest_resolved"), F.col("age"))
    t1, t2 = F.col("t1"), F.col("t2")
    dtype = (F.when(t1.isNotNull() & (t2.isNull() | (t1 >= t2)), "type1")
             .when(t2.isNotNull(), "type2").otherwise("unknown"))
    return ev.select("person_id", "latest_diagnosis", "latest_resolved", "age",
                     F.coalesce(on, F.lit(False)).alias("on_register"),
                     dtype.alias("diabetes_type"))


def unresolved_registers(spark, base=None, as_of: str = AS_OF,
                         specs: tuple[UnresolvedSpec, ...] = UNRESOLVED_REGISTERS) -> DataFrame:
    """Registers needing the latest diagnosis to follow the latest resolution."""
    ctx = as_context(spark, base)
    roles = {}
    for s in specs:
        roles[f"{s.name}_d"] = [s.diagnosis]
        roles[f"{s.name}_r"] = [s.resolution]
    ev = role_latest(ctx, roles, as_of).join(_age(ctx, as_of), "person_id", "left")
    rows = []
    for s in specs:
        d, r = F.col(f"{s.name}_d"), F.col(f"{s.name}_r")
        on = unresolved_rule(s, d, r, F.col("age"))
        rows.append(F.struct(F.lit(s.name).alias("register"), d.alias("latest_diagnosis"),
                             r.alias("latest_resolved"),
                             F.coalesce(on, F.lit(False)).alias("on_register")))
    long = ev.select("person_id", F.explode(F.array(*rows)).alias("r")).select("person_id", "r.*")
    return long.filter(F.col("latest_diagnosis").isNotNull())


def ever_registers(spark, base=None, as_of: str = AS_OF,
                   registers: dict[str, str] | None = None) -> DataFrame:
    """Never-resolved conditions: first and latest event date per person and register."""
    ctx = as_context(spark, base)
    regs = registers or EVER_REGISTERS
    to_name = F.create_map(*[x for name, cl in regs.items() for x in (F.lit(cl), F.lit(name))])
    ev = ctx.coded(list(regs.values())).filter(F.col("event_date") <= lit_date(as_of))
    return (ev.withColumn("register", to_name[F.col("cluster_id")])
            .groupBy("person_id", "register")
            .agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("latest_date")))


def asthma_register(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Unresolved asthma, age 6+, with an asthma drug issued in the last 12 months."""
    ctx = as_context(spark, base)
    ev = role_latest(ctx, {"latest_diagnosis": ["AST_DX"], "latest_resolved": ["AST_RES"]}, as_of)
    ev = ev.filter(F.col("latest_diagnosis").isNotNull())
    out = ev.join(_age(ctx, as_of), "person_id", "left").join(asthma_drugs(ctx, as_of),
                                                              "person_id", "left")
    on = asthma_rule(F.col("latest_diagnosis"), F.col("latest_resolved"), F.col("age"),
                     F.col("recent_drug"))
    return out.select("person_id", "latest_diagnosis", "latest_drug_date",
                      F.coalesce(on, F.lit(False)).alias("on_register"))


def smi_register(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Unresolved severe mental illness, or lithium issued in the last six months."""
    ctx = as_context(spark, base)
    ev = role_latest(ctx, {"d": ["SMI_DX"], "r": ["SMI_RES"]}, as_of).select(
        "person_id", (F.col("d").isNotNull() & _after(F.col("d"), F.col("r"))).alias("diagnosed"))
    ref = lit_date(as_of)
    lith = (ctx.drug_orders(["LITHIUM_DRUG"])
            .filter(F.col("order_date").between(months_back(as_of, 6), ref))
            .select("person_id").distinct().withColumn("on_lithium", F.lit(True)))
    out = ev.join(lith, "person_id", "full")
    out = out.select("person_id", F.coalesce("diagnosed", F.lit(False)).alias("diagnosed"),
                     F.coalesce("on_lithium", F.lit(False)).alias("on_lithium"))
    return out.filter(F.col("diagnosed") | F.col("on_lithium"))


def ckd_register(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Adults whose latest stage 3-5 code follows any stage 1-2 code and any resolution."""
    ctx = as_context(spark, base)
    ev = role_latest(ctx, {"latest_stage_3_5": ["CKD_DX"], "latest_stage_1_2": ["CKD_12"],
                           "latest_resolved": ["CKD_RES"]}, as_of)
    ev = ev.filter(F.col("latest_stage_3_5").isNotNull()).join(_age(ctx, as_of), "person_id", "left")
    on = ckd_rule(F.col("latest_stage_3_5"), F.col("latest_stage_1_2"),
                  F.col("latest_resolved"), F.col("age"))
    return ev.select("person_id", "latest_stage_3_5", "latest_stage_1_2", "latest_resolved",
                     F.coalesce(on, F.lit(False)).alias("on_register"))


def ndh_register(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Non-diabetic hyperglycaemia: adult at first code, diabetes never coded or resolved."""
    ctx = as_context(spark, base)
    ref = lit_date(as_of)
    ndh = (ctx.coded(["NDH_DX"]).filter(F.col("event_date") <= ref)
           .groupBy("person_id").agg(F.min("event_date").alias("first_ndh_date")))
    diab = role_latest(ctx, {"d": ["DIAB_DX"], "r": ["DIAB_RES"]}, as_of)
    demo = golden_demographics(ctx, as_of=as_of).select("person_id", "birth_year")
    out = ndh.join(demo, "person_id", "left").join(diab, "person_id", "left")
    no_diab = F.col("d").isNull() | (F.col("r").isNotNull() & (F.col("r") > F.col("d")))
    adult = (F.year("first_ndh_date") - F.col("birth_year")) >= 18
    return out.filter(F.coalesce(adult & no_diab, F.lit(False))).select("person_id",
                                                                        "first_ndh_date")


ETHNIC_LOWER_CUT = ("asian", "black", "mixed", "other")


def obesity_register(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Adults with a BMI at ``as_of``: on the register at 30, or 27.5 for listed groups."""
    from registrum.plans.measurements import derived_bmi, latest_ethnicity
    from registrum.operators.relational import latest

    ctx = as_context(spark, base)
    bmi = derived_bmi(ctx).filter(F.col("event_date") <= lit_date(as_of))
    cur = latest(bmi, ["person_id"], [F.col("event_date").desc()])
    eth = latest_ethnicity(ctx).select("person_id", "ethnicity")
    out = cur.join(_age(ctx, as_of), "person_id", "left").filter(F.col("age") >= 18) \
        .join(eth, "person_id", "left")
    lower = F.coalesce(F.col("ethnicity").isin(*ETHNIC_LOWER_CUT), F.lit(False))
    on = (F.col("bmi") >= 30) | (lower & (F.col("bmi") >= 27.5))
    return out.select("person_id", "bmi", F.col("event_date").alias("bmi_date"),
                      on.alias("on_register"))


MATRIX_FLAGS = ("diab", "af", "hf", "hyp", "dep", "pall", "ast", "ckd", "chd", "stroke", "dementia")


def register_flags(ctx, as_of: str = AS_OF) -> DataFrame:
    """Per person, one boolean per register (only people on at least one list)."""
    return ctx.memo(("register_flags", as_of), lambda: _register_flags(ctx, as_of))


def _register_flags(ctx, as_of: str) -> DataFrame:
    """All register flags from one conditional aggregate per person.

    Every register's evidence is a latest timestamp per cluster role (or, for
    never-resolved conditions, any event dated by ``as_of``), so a single
    ``groupBy`` over the coded events of all the clusters involved yields a
    wide row per person; one age join and one asthma-drug join complete it and
    each rule is a column expression.
    """
    eod, ref = end_of_day(as_of), lit_date(as_of)
    roles = {"diab_d": "DIAB_DX", "diab_r": "DIAB_RES", "ast_d": "AST_DX", "ast_r": "AST_RES",
             "ckd_d": "CKD_DX", "ckd_12": "CKD_12", "ckd_r": "CKD_RES"}
    for spec in UNRESOLVED_REGISTERS:
        roles[f"{spec.name}_d"] = spec.diagnosis
        roles[f"{spec.name}_r"] = spec.resolution
    clusters = sorted({*roles.values(), *EVER_REGISTERS.values()})
    cl, ts = F.col("cluster_id"), F.col("clinical_ts")
    wide = ctx.coded(clusters).groupBy("person_id").agg(
        *[F.max(F.when((cl == c) & (ts <= eod), ts)).alias(n) for n, c in roles.items()],
        *[F.bool_or((cl == c) & (F.col("event_date") <= ref)).alias(f"ever_{n}")
          for n, c in EVER_REGISTERS.items()])
    wide = (wide.join(_age(ctx, as_of), "person_id", "left")
            .join(asthma_drugs(ctx, as_of), "person_id", "left"))
    age = F.col("age")
    rules = {
        "diab": diabetes_rule(F.col("diab_d"), F.col("diab_r"), age),
        **{s.name: unresolved_rule(s, F.col(f"{s.name}_d"), F.col(f"{s.name}_r"), age)
           for s in UNRESOLVED_REGISTERS},
        "ast": asthma_rule(F.col("ast_d"), F.col("ast_r"), age, F.col("recent_drug")),
        "ckd": ckd_rule(F.col("ckd_d"), F.col("ckd_12"), F.col("ckd_r"), age),
        **{n: F.col(f"ever_{n}") for n in EVER_REGISTERS},
    }
    out = wide.select("person_id", *[F.coalesce(rules[n], F.lit(False)).alias(n)
                                     for n in MATRIX_FLAGS])
    any_flag = F.lit(False)
    for n in MATRIX_FLAGS:
        any_flag = any_flag | F.col(n)
    return out.filter(any_flag)


def condition_matrix(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """A flag per register and multimorbidity counts for every living person."""
    ctx = as_context(spark, base)
    pop = golden_demographics(ctx, as_of=as_of).filter(~F.col("is_deceased")).select("person_id")
    out = pop.join(register_flags(ctx, as_of), "person_id", "left")
    flags = [F.coalesce(F.col(n), F.lit(False)).alias(n) for n in MATRIX_FLAGS]
    out = out.select("person_id", *flags)
    n = sum(F.col(name).cast("int") for name in MATRIX_FLAGS)
    return out.withColumns({"n_conditions": n.cast("int"), "is_multimorbid": n >= 2})


PREVALENCE_MIN_AGE = {"diab": 17, "hyp": 18, "ckd": 18, "dep": 18, "ast": 6, "af": 0, "chd": 0}


def register_prevalence(spark, base=None, as_of: str = AS_OF,
                        min_age: dict[str, int] | None = None) -> DataFrame:
    """Register size over the age-eligible list per practice and condition."""
    from registrum.plans.identity import person_practice

    ctx = as_context(spark, base)
    rules = min_age or PREVALENCE_MIN_AGE
    people = person_practice(ctx, as_of).join(_age(ctx, as_of), "person_id", "left")
    flags = register_flags(ctx, as_of)
    wide = people.join(flags, "person_id", "left")
    per_condition = F.explode(F.array(*[
        F.struct(F.lit(c).alias("condition"), (F.col("age") >= a).alias("eligible"),
                 F.coalesce(F.col(c), F.lit(False)).alias("on_register"))
        for c, a in rules.items()]))
    long = wide.select("practice_code", per_condition.alias("x")).select("practice_code", "x.*")
    agg = long.groupBy("practice_code", "condition").agg(
        F.count_if(F.col("eligible")).alias("eligible"),
        F.count_if(F.col("eligible") & F.col("on_register")).alias("on_register"))
    return (agg.filter(F.col("eligible") > 0)
            .withColumn("prevalence", F.col("on_register") / F.col("eligible")))


def pregnancy_status(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Not male, pregnancy coded in the last nine months and later than any delivery."""
    ctx = as_context(spark, base)
    ref = lit_date(as_of)
    ev = ctx.coded(["PREG", "DELIV"]).filter(F.col("event_date") <= ref)
    agg = ev.groupBy("person_id").agg(
        F.max(F.when((F.col("cluster_id") == "PREG")
                     & (F.col("event_date") >= months_back(as_of, 9)), F.col("event_date")))
        .alias("latest_pregnancy_date"),
        F.max(F.when(F.col("cluster_id") == "DELIV", F.col("event_date"))).alias("_deliv"))
    demo = golden_demographics(ctx, as_of=as_of).select("person_id", "gender")
    out = agg.join(demo, "person_id", "left").filter(
        F.col("latest_pregnancy_date").isNotNull()
        & (F.col("_deliv").isNull() | (F.col("latest_pregnancy_date") > F.col("_deliv")))
        & (F.coalesce(F.col("gender"), F.lit("")) != "M"))
    return out.select("person_id", "latest_pregnancy_date")


OBSTRUCTION_BELOW = 0.7
NEAR_DAYS = (93, 186)


def copd_register(spark, base=None, as_of: str = AS_OF, rule_change: str = "2023-04-01",
                  spirometry_cluster: str = "FEV1_FVC", require_unresolved: bool = False
                  ) -> DataFrame:
    """COPD register with an index date and ordered spirometry rules.

    Index date: the first diagnosis after the latest resolution; the first
    diagnosis ever if there is none since, or no resolution.  Rules, first match
    wins: 1 indexed before ``rule_change``; 2 an obstructive spirometry ratio
    (below 0.7) from 93 days before to 186 after the index date; 3 the same
    around the start of a current registration that began in the last 12
    months; 4 everyone else diagnosed.  The national rule keeps resolved people
    on the list; set ``require_unresolved`` to require the latest diagnosis
    after the latest resolution instead.
    """
    from registrum.plans.identity import current_registrations, registrations

    ctx = as_context(spark, base)
    ref, day = lit_date(as_of), F.col("event_date")
    ev = ctx.coded(["COPD_DX", "COPD_RES"]).filter(day <= ref)
    dx, res = F.col("cluster_id") == "COPD_DX", F.col("cluster_id") == "COPD_RES"
    resolved = F.max(F.when(res, day)).over(Window.partitionBy("person_id"))
    agg = ev.withColumn("_resolved", resolved).groupBy("person_id").agg(
        F.coalesce(F.min(F.when(dx & (day > F.col("_resolved")), day)), F.min(F.when(dx, day))).alias("index_date"),
        F.max(F.when(dx, F.col("clinical_ts"))).alias("_d"),
        F.max(F.when(res, F.col("clinical_ts"))).alias("_r"),
    ).filter(F.col("index_date").isNotNull())
    new = current_registrations(registrations(ctx), as_of).filter(F.col("start_date") > months_back(as_of, 12))
    people = agg.join(new.groupBy("person_id").agg(F.max("start_date").alias("_joined")), "person_id", "left")
    ratios = ctx.coded([spirometry_cluster], programmes=True).filter(
        (day <= ref) & (F.col("result_value") > 0) & (F.col("result_value") < OBSTRUCTION_BELOW))
    before, after = NEAR_DAYS

    def near(date: str) -> Column:
        return F.coalesce(F.bool_or(F.col("_day").between(F.date_sub(date, before), F.date_add(date, after))), F.lit(False))

    found = people.join(ratios.select("person_id", day.alias("_day")).distinct(), "person_id", "left").groupBy(
        *people.columns).agg(near("index_date").alias("_at_index"), near("_joined").alias("_at_joining"))
    rule = (F.when(F.col("index_date") < lit_date(rule_change), 1).when(F.col("_at_index"), 2)
            .when(F.col("_at_joining"), 3).otherwise(4))
    on = _after(F.col("_d"), F.col("_r")) if require_unresolved else F.lit(True)
    return found.select("person_id", "index_date", rule.alias("rule_number"),
                        F.col("_r").isNotNull().alias("has_resolution"), on.alias("on_register"))


# --------------------------------------------------------------------------- more registers


@dataclass(frozen=True)
class EverSpec:
    """A never-resolved register: any diagnosis by ``as_of``, with optional conditions."""

    name: str
    diagnosis: str
    diagnosed_from: str | None = None
    min_age_at_first: int | None = None
    min_age: int | None = None


# Further registers of never-resolved conditions.  Cancer counts from a
# diagnosis on or after 2003-04-01; rheumatoid arthritis needs age 16 or over at
# the first diagnosis; familial hypercholesterolaemia age 20 or over.
MORE_EVER_REGISTERS = (
    EverSpec("pad", "PAD_DX"), EverSpec("cancer", "CAN_DX", diagnosed_from="2003-04-01"),
    EverSpec("rheumatoid_arthritis", "RA_DX", min_age_at_first=16),
    EverSpec("autism", "AUTISM_DX"), EverSpec("cerebral_palsy", "CP_DX"),
    EverSpec("chronic_liver_disease", "CLD_DX"),
    EverSpec("familial_hypercholesterolaemia", "FH_DX", min_age=20),
    EverSpec("gestational_diabetes", "GESTDIAB_DX"), EverSpec("hypothyroidism", "THY_DX"),
    EverSpec("motor_neurone_disease", "MND_DX"), EverSpec("multiple_sclerosis", "MS_DX"),
    EverSpec("nafld", "NAFLD_DX"), EverSpec("osteoarthritis", "OA_DX"),
    EverSpec("parkinsons", "PARK_DX"),
)

# Further registers where the latest diagnosis must follow the latest resolution.
MORE_UNRESOLVED_REGISTERS = (
    UnresolvedSpec("learning_disability", "LD_DX", "LD_RES"),
    UnresolvedSpec("adhd", "ADHD_DX", "ADHD_RES"),
    UnresolvedSpec("anxiety", "ANX_DX", "ANX_RES"),
    UnresolvedSpec("epilepsy", "EPIL_DX", "EPIL_RES", min_age=18),
)

# Epilepsy also needs an anti-epileptic drug issued in the last six months.
EPILEPSY_DRUG = ("EPIL_DRUG", 6)

# Osteoporosis: a diagnosis, and either age 50-74 with a fragility fracture from
# 2012-04-01 and a DXA scan (or a T-score of -2.5 or lower), or age 75 or over
# with a fragility fracture from 2014-04-01.
OSTEOPOROSIS = {"diagnosis": "OST_DX", "fracture": "FRAG_FRAC", "scan": "DXA_SCAN",
                "t_score": "DXA_TSCORE"}

# Frailty from the latest electronic frailty index score (value on the code).
FRAILTY_SCORE = "EFI_SCORE"


def more_registers(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Further registers in one pass: one row per person and register with any evidence.

    Covers peripheral arterial disease, cancer, rheumatoid arthritis and the
    never-resolved conditions above; learning disability, ADHD, anxiety and
    epilepsy (with a recent drug); osteoporosis; frailty (on the register
    when the latest index is moderate or severe, with the band in
    ``detail``); and age-limited views: asthma under 18 and learning
    disability under 14.  All evidence comes from one conditional aggregate
    per person over the clusters involved.
    """
    from registrum.operators.rules import band_score

    ctx = as_context(spark, base)
    eod, ref = end_of_day(as_of), lit_date(as_of)
    cl, ts, day = F.col("cluster_id"), F.col("clinical_ts"), F.col("event_date")
    ost = OSTEOPOROSIS
    clusters = sorted({*[s.diagnosis for s in MORE_EVER_REGISTERS],
                       *[c for s in MORE_UNRESOLVED_REGISTERS for c in (s.diagnosis, s.resolution)],
                       *ost.values(), FRAILTY_SCORE})
    seen = ctx.coded(clusters, programmes=True).filter(ts <= eod)
    aggs = []
    for s in MORE_EVER_REGISTERS:
        dx = cl == s.diagnosis
        aggs += [F.min(F.when(dx, day)).alias(f"{s.name}_first"),
                 F.max(F.when(dx, ts)).alias(f"{s.name}_d")]
        if s.diagnosed_from:
            aggs.append(F.bool_or(dx & (day >= lit_date(s.diagnosed_from))).alias(f"{s.name}_since"))
    for s in MORE_UNRESOLVED_REGISTERS:
        aggs += [F.max(F.when(cl == s.diagnosis, ts)).alias(f"{s.name}_d"),
                 F.max(F.when(cl == s.resolution, ts)).alias(f"{s.name}_r")]
    aggs += [F.max(F.when(cl == ost["diagnosis"], ts)).alias("osteoporosis_d"),
             F.bool_or((cl == ost["fracture"]) & (day >= lit_date("2012-04-01"))).alias("_frac12"),
             F.bool_or((cl == ost["fracture"]) & (day >= lit_date("2014-04-01"))).alias("_frac14"),
             F.bool_or((cl == ost["scan"]) | ((cl == ost["t_score"])
                                             & (F.col("result_value") <= -2.5))).alias("_dxa"),
             F.max_by(F.when(cl == FRAILTY_SCORE, F.col("result_value")),
                      F.when(cl == FRAILTY_SCORE, F.struct(ts, F.col("id")))).alias("_efi"),
             F.max(F.when(cl == FRAILTY_SCORE, ts)).alias("frailty_d")]
    drug, months = EPILEPSY_DRUG
    epil_drug = (ctx.drug_orders([drug], programmes=True)
                 .filter(F.col("order_date").between(months_back(as_of, months), ref))
                 .select("person_id").distinct().withColumn("_epil_drug", F.lit(True)))
    demo = golden_demographics(ctx, as_of=as_of).select("person_id", "birth_year")
    wide = (seen.groupBy("person_id").agg(*aggs).join(_age(ctx, as_of), "person_id", "left")
            .join(demo, "person_id", "left").join(epil_drug, "person_id", "left"))
    age = F.col("age")
    rows = []

    def add(name: str, d: Column, on: Column, detail: Column | None = None):
        rows.append(F.when(d.isNotNull(), F.struct(
            F.lit(name).alias("register"), d.alias("latest_diagnosis"),
            F.coalesce(on, F.lit(False)).alias("on_register"),
            (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))))

    for s in MORE_EVER_REGISTERS:
        d = F.col(f"{s.name}_d")
        on = d.isNotNull()
        if s.diagnosed_from:
            on = on & F.coalesce(F.col(f"{s.name}_since"), F.lit(False))
        if s.min_age_at_first is not None:
            on = on & ((F.year(F.col(f"{s.name}_first")) - F.col("birth_year")) >= s.min_age_at_first)
        if s.min_age is not None:
            on = on & (age >= s.min_age)
        add(s.name, d, on)
    for s in MORE_UNRESOLVED_REGISTERS:
        d = F.col(f"{s.name}_d")
        on = unresolved_rule(s, d, F.col(f"{s.name}_r"), age)
        if s.name == "epilepsy":
            on = on & F.coalesce(F.col("_epil_drug"), F.lit(False))
        add(s.name, d, on)
    ld_on = unresolved_rule(MORE_UNRESOLVED_REGISTERS[0], F.col("learning_disability_d"),
                            F.col("learning_disability_r"), age)
    add("learning_disability_under_14", F.col("learning_disability_d"), ld_on & (age < 14))
    frac = F.coalesce(F.col("_frac12"), F.lit(False)) & F.coalesce(F.col("_dxa"), F.lit(False))
    ost_on = (age.between(50, 74) & frac) | ((age >= 75) & F.coalesce(F.col("_frac14"), F.lit(False)))
    add("osteoporosis", F.col("osteoporosis_d"), ost_on)
    severity = band_score(F.col("_efi"), "efi")
    add("frailty", F.col("frailty_d"), severity.isin("moderately_frail", "severely_frail"), severity)
    out = wide.select("person_id", F.explode(F.array_compact(F.array(*rows))).alias("x"))
    out = out.select("person_id", "x.*")
    asthma = asthma_register(ctx, as_of=as_of).join(_age(ctx, as_of), "person_id", "left")
    under_18 = (asthma.filter(F.col("on_register") & (F.col("age") < 18))
                .select("person_id", F.lit("asthma_under_18").alias("register"),
                        "latest_diagnosis",
                        F.lit(True).alias("on_register"), F.lit(None).cast("string").alias("detail")))
    return out.unionByName(under_18)
