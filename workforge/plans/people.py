"""Who reports to whom, however far up, how long people stay, and how many to hire."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforge.functions.dates import lit_date
from workforge.functions.text import match_key
from workforge.operators.names import standardize
from workforge.plans.warehouse import Warehouse, write_table
from workforge.session import new_run_dir


def _step(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "reporting-lines")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_lines(people: DataFrame) -> DataFrame:
    """Of each ``id`` with its ``boss`` (NULL for none): ``top``, ``depth``, ``in_loop`` and ``below``, the number of others under it.

    Each round doubles the steps looked up: who stands 2, 4, 8 steps above, and
    how many people stand less than so many steps below. A line of a thousand
    managers takes ten rounds. Rounds end once nobody but tops and members of
    loops is looked up any more. ``top`` and ``depth`` are NULL for those whose
    way up enters a loop.
    """
    # `up` stands `steps` above `id`, or at the top of its line; `low` is the smallest id on the way there.
    state = _step(people.select("id", F.coalesce("boss", "id").alias("up"), F.col("boss").isNotNull().cast("long").alias("steps"), F.least("id", "boss").alias("low"), F.lit(1).cast("long").alias("size")))
    reach, seen = 1, None
    while True:
        upper = state.select(F.col("id").alias("up"), F.col("up").alias("up_2"), F.col("steps").alias("steps_2"), F.col("low").alias("low_2"))
        added = state.where(F.col("steps") == reach).groupBy("up").agg(F.sum("size").alias("more")).withColumnRenamed("up", "id")
        moved = state.join(upper, "up").join(added, "id", "left")
        state = _step(
            moved.select(
                "id",
                F.col("up_2").alias("up"),
                (F.col("steps") + F.col("steps_2")).alias("steps"),
                F.least("low", "low_2").alias("low"),
                (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
                (F.col("low") != F.least("low", "low_2")).alias("lower"),
            )
        )
        reach *= 2
        looked_up, lowered = state.agg(F.count_distinct("up"), F.count_if("lower")).first()
        if lowered == 0 and looked_up == seen:
            break
        seen = looked_up
    tops = people.where("boss is null").select(F.col("id").alias("top"))
    lines = state.join(tops, F.col("up") == F.col("top"), "left")
    # What is looked up without being a top belongs to a loop; its smallest id names the loop.
    looping = lines.where("top is null")
    members = looping.select(F.col("up").alias("id")).distinct().withColumn("in_loop", F.lit(True))
    named = state.select(F.col("id").alias("up"), F.col("low").alias("loop"))
    caught = looping.select("up").join(named, "up").groupBy("loop").agg(F.count("*").alias("caught")).withColumnRenamed("loop", "low")
    marked = lines.join(members, "id", "left").join(caught, "low", "left")
    return marked.select(
        "id",
        "top",
        F.when(F.col("top").isNotNull(), F.col("steps")).cast("int").alias("depth"),
        F.coalesce("in_loop", F.lit(False)).alias("in_loop"),
        (F.when(F.col("in_loop"), F.col("caught")).otherwise(F.col("size")) - 1).alias("below"),
    )


def reporting_lines(wh: Warehouse) -> DataFrame:
    """Every active employee's manager, top manager, depth and reports, and who manages themselves in a loop."""
    as_of = F.lit(wh.cfg.as_of)
    active = wh.silver["silver_employees"].where((F.col("hire_date") <= as_of) & (F.col("termination_date").isNull() | (F.col("termination_date") > as_of)))
    staff = active.select(match_key("employee_id").alias("id"), F.col("employee_id").alias("EmployeeID"), match_key("manager_id").alias("_manager"))
    known = staff.select(F.col("id").alias("boss"), F.col("EmployeeID").alias("ManagerID"))
    people = _step(staff.join(known, F.col("_manager") == F.col("boss"), "left").drop("_manager"))
    direct = people.where("boss != id").groupBy("boss").agg(F.count("*").alias("direct")).withColumnRenamed("boss", "id")
    tops = people.select(F.col("id").alias("top"), F.col("EmployeeID").alias("TopManagerID"))
    lines = people.drop("boss").join(resolve_lines(people.select("id", "boss")), "id").join(direct, "id", "left").join(tops, "top", "left")
    return lines.select(
        "EmployeeID",
        "ManagerID",
        "TopManagerID",
        F.col("depth").alias("Depth"),
        F.col("in_loop").alias("InLoop"),
        F.coalesce("direct", F.lit(0)).cast("long").alias("DirectReports"),
        F.col("below").cast("long").alias("AllReports"),
    )


def _department_staff(wh: Warehouse, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Employees ``n`` per standard department ``_k``, hire date and exit date; and the ``DepartmentName`` of each department ``_named``."""
    equal = wh.silver["silver_employees"].groupBy("department", "hire_date", "termination_date").agg(F.count("*").alias("n"))
    staff = standardize(equal, "department", aliases, "department").withColumn("_k", F.lower("department"))
    return staff, staff.groupBy("_k").agg(F.min("department").alias("DepartmentName")).withColumnRenamed("_k", "_named")


def tenure_survival(wh: Warehouse, aliases: DataFrame) -> DataFrame:
    """Share of staff expected to stay beyond each tenure at which somebody left, per standard department.

    Those still employed count as staff up to the reporting date, those hired
    before the first extract from then on (a product-limit estimate).
    """
    as_of, start = lit_date(wh.cfg.as_of), lit_date(wh.cfg.calendar_start)
    staff, spelling = _department_staff(wh, aliases)
    seen = staff.withColumns({"_from": F.greatest("hire_date", start), "_to": F.least("termination_date", as_of)}).where("_from <= _to")
    tenure = lambda day: F.datediff(day, "hire_date")
    left = F.coalesce(F.col("termination_date") <= as_of, F.lit(False))
    # Staff enter the count at their first observed tenure and leave it the day after their last.
    changes = F.array(
        F.struct(tenure("_from").alias("TenureDays"), F.col("n").alias("change"), F.lit(0).cast("long").alias("exits")),
        F.struct(tenure("_to").alias("TenureDays"), F.lit(0).cast("long").alias("change"), F.when(left, F.col("n")).otherwise(0).alias("exits")),
        F.struct((tenure("_to") + 1).alias("TenureDays"), (-F.col("n")).alias("change"), F.lit(0).cast("long").alias("exits")),
    )
    daily = seen.select("_k", F.inline(changes)).groupBy("_k", "TenureDays").agg(F.sum("change").alias("change"), F.sum("exits").alias("Exits"))
    # At most one row per department and day of tenure from here on.
    order = Window.partitionBy("_k").orderBy("TenureDays").rowsBetween(Window.unboundedPreceding, 0)
    exits = daily.withColumn("AtRisk", F.sum("change").over(order)).where("Exits > 0")
    survival = exits.withColumn("Survival", F.product(1 - F.col("Exits") / F.col("AtRisk")).over(order))
    return survival.join(spelling, F.col("_k").eqNullSafe(F.col("_named"))).select("DepartmentName", "TenureDays", "AtRisk", "Exits", "Survival")


def workforce_plan(wh: Warehouse, aliases: DataFrame) -> DataFrame:
    """Per standard department and month-end of the coming year: staff expected to remain, and hires needed to hold today's headcount.

    Someone's chance of staying until a day is the share of staff that outlasted
    the tenures in between (``tenure_survival``), unless their exit is already
    recorded. Known joiners reduce the hires needed; open requisitions stand
    beside them for comparison. HiresNeeded is negative where more people join
    than are expected to leave.
    """
    today = lit_date(wh.cfg.as_of)
    staff, spelling = _department_staff(wh, aliases)
    month_ends = [F.last_day(F.add_months(today, n)) for n in range(1, 13)]
    dated = staff.where(F.coalesce(F.col("termination_date") > today, F.lit(True))).select(
        "_k", "hire_date", "termination_date", "n", F.explode(F.array(today, *month_ends)).alias("PlanDate")
    )

    # One row per tenure with exits, and one per group of staff and date, which reads what has gone before it.
    # Tenures that nobody outlasted are counted apart, as they have no logarithm.
    stay = 1 - F.col("Exits") / F.col("AtRisk")
    curve = tenure_survival(wh, aliases).select(
        F.lower("DepartmentName").alias("_k"), "TenureDays", F.when(stay > 0, F.log(stay)).otherwise(0.0).alias("_log"), (stay <= 0).cast("int").alias("_last")
    )
    present = dated.where(F.col("hire_date") <= today).withColumn("TenureDays", F.datediff("PlanDate", "hire_date"))
    so_far = Window.partitionBy("_k").orderBy("TenureDays").rangeBetween(Window.unboundedPreceding, 0)
    passed = present.unionByName(curve, allowMissingColumns=True).withColumns({"_log": F.sum("_log").over(so_far), "_last": F.sum("_last").over(so_far)})
    group = Window.partitionBy("_k", "hire_date", "termination_date")
    since = passed.where("PlanDate is not null").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("_log", "_last")})
    since = since.withColumns({"_log": F.col("_log") - F.max("_log").over(group), "_last": F.col("_last") - F.min("_last").over(group)})
    chance = (
        F.when(F.col("termination_date").isNotNull(), (F.col("termination_date") > F.col("PlanDate")).cast("double"))
        .when(F.col("_last") > 0, 0.0)
        .otherwise(F.exp("_log"))
    )
    # Added as decimals, the sum does not depend on the order of rows and never rises from month to month.
    remaining = since.groupBy("_k", "PlanDate").agg(
        F.sum("n").alias("Headcount"), F.sum(chance.cast("decimal(19,18)") * F.col("n").cast("decimal(10,0)")).cast("double").alias("ExpectedStaff")
    )

    there = (F.col("hire_date") <= F.col("PlanDate")) & F.coalesce(F.col("termination_date") > F.col("PlanDate"), F.lit(True))
    joiners = dated.where((F.col("hire_date") > today) & there).groupBy("_k", "PlanDate").agg(F.sum("n").alias("joiners"))
    asked = wh.silver["silver_requisitions"].where("status = 'Open'").groupBy("department").agg(F.count("*").alias("n"))
    asked = standardize(asked, "department", aliases, "department").groupBy(F.lower("department").alias("_asked")).agg(F.sum("n").alias("open"))
    # From here on there is a row per department and month.
    joiners = joiners.withColumnsRenamed({"_k": "_joined", "PlanDate": "_date"})
    plan = (
        remaining.where(F.col("PlanDate") > today)
        .join(joiners, F.col("_k").eqNullSafe(F.col("_joined")) & (F.col("PlanDate") == F.col("_date")), "left")
        .join(asked, F.col("_k").eqNullSafe(F.col("_asked")), "left")
        .join(spelling, F.col("_k").eqNullSafe(F.col("_named")))
        .withColumn("KnownJoiners", F.coalesce("joiners", F.lit(0)).cast("long"))
    )
    return plan.select(
        "PlanDate",
        "DepartmentName",
        "Headcount",
        "ExpectedStaff",
        "KnownJoiners",
        (F.col("Headcount") - F.col("ExpectedStaff") - F.col("KnownJoiners")).alias("HiresNeeded"),
        F.coalesce("open", F.lit(0)).cast("long").alias("OpenRequisitions"),
    )
