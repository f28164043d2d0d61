"""Chi-square test of independence on a 2x2 table, as column arithmetic.

The statistic uses Yates' continuity correction, the default of the common scientific
Python implementation for a 2x2 table with one degree of freedom:

    chi2 = N * max(0, |ad - bc| - N/2)^2 / ((a+b)(c+d)(a+c)(b+d))
    p    = erfc(sqrt(chi2 / 2))

``erfc`` comes from the Apache Commons Math library that ships with Spark, called once
per result row through ``reflect``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Critical value of chi-square with one degree of freedom at alpha = 0.05.
CHI2_CRITICAL_1DOF_05 = 3.841458820694124


def erfc(x: Column) -> Column:
    return F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x.cast("double")).cast("double")


def yates_chi_square(cells: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add the test columns to a one-row frame of cells a, b, c, d.

    ``a`` = (not x, not y), ``b`` = (not x, y), ``c`` = (x, not y), ``d`` = (x, y).
    The test runs only when both flags take both values; otherwise the statistics are
    NULL and ``testable`` is false.
    """
    a, b, c, d = (F.col(k).cast("double") for k in ("a", "b", "c", "d"))
    n = a + b + c + d
    testable = ((F.col("a") + F.col("b")) > 0) & ((F.col("c") + F.col("d")) > 0) \
        & ((F.col("a") + F.col("c")) > 0) & ((F.col("b") + F.col("d")) > 0)
    excess = F.greatest(F.lit(0.0), F.abs(a * d - b * c) - n / 2)
    chi2 = n * excess * excess / ((a + b) * (c + d) * (a + c) * (b + d))
    p = erfc(F.sqrt(F.col("chi2") / 2))
    return (cells
            .withColumn("testable", testable)
            .withColumn("chi2", F.when(F.col("testable"), chi2))
            .withColumn("dof", F.when(F.col("testable"), F.lit(1)))
            .withColumn("p_value", F.when(F.col("testable"), p))
            .withColumn("reject_h0", F.when(F.col("testable"), F.col("p_value") < alpha)))
