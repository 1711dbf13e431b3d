"""Physiology formulas as Spark column expressions.

Each function takes Columns and returns a Column. A null input yields a null
output. Literals are doubles so that arithmetic stays in double precision.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def clip(x, lo, hi) -> Column:
    """Clamp to [lo, hi]; null stays null (least/greatest would skip it)."""
    x = _c(x)
    return F.when(x.isNotNull(), F.least(F.greatest(x, _c(lo)), _c(hi)))


# --- Profiles ---------------------------------------------------------------

# BMI class lower bounds, lower bound inclusive, with their names.
BMI_CLASSES = [
    (None, "Underweight"),
    (18.5, "Normal"),
    (25.0, "Overweight"),
    (30.0, "Obese Class I"),
    (35.0, "Obese Class II"),
    (40.0, "Obese Class III"),
]


def bmi(weight_kg, height_cm) -> Column:
    h = _c(height_cm) / F.lit(100.0)
    return F.try_divide(_c(weight_kg), h * h)


def bmi_class(b) -> Column:
    b = _c(b)
    expr = None
    for lower, name in reversed(BMI_CLASSES):
        if lower is None:
            expr = expr.otherwise(F.lit(name)) if expr is not None else F.lit(name)
        elif expr is None:
            expr = F.when(b >= F.lit(lower), F.lit(name))
        else:
            expr = expr.when(b >= F.lit(lower), F.lit(name))
    return F.when(b.isNotNull(), expr)


def max_hr(age) -> Column:
    """Age-predicted maximum heart rate: 208 - 0.7 x age."""
    return F.lit(208.0) - F.lit(0.7) * _c(age).cast("double")


def expected_resting_hr(b, age) -> Column:
    """60 bpm, +10 when obese (BMI >= 30), -5 above 60 years."""
    value = (F.lit(60.0)
             + F.when(_c(b) >= 30.0, F.lit(10.0)).otherwise(F.lit(0.0))
             - F.when(_c(age) > 60, F.lit(5.0)).otherwise(F.lit(0.0)))
    return F.when(_c(b).isNotNull() & _c(age).isNotNull(), value)


def insulin_sensitivity(b, age) -> Column:
    """1 - 0.02 per BMI point over 25 - 0.005 per year over 30, in [0.1, 1.5]."""
    raw = (F.lit(1.0)
           - F.lit(0.02) * F.greatest(F.lit(0.0), _c(b) - F.lit(25.0))
           - F.lit(0.005) * F.greatest(F.lit(0.0), _c(age).cast("double") - F.lit(30.0)))
    return F.when(_c(b).isNotNull() & _c(age).isNotNull(), clip(raw, 0.1, 1.5))


# --- Glucose and cardio -----------------------------------------------------

LOW_GLUCOSE = 70  # mg/dL, hypoglycemia threshold


def severity(glucose) -> Column:
    """Hypoglycemia severity: clip((70 - g) / 30, 0, 1)."""
    return clip((F.lit(70.0) - _c(glucose).cast("double")) / F.lit(30.0), 0.0, 1.0)


def expected_hr(rest, i, sev, mx) -> Column:
    raw = _c(rest) + F.lit(110.0) * _c(i) + F.lit(30.0) * _c(sev)
    return F.when(raw.isNotNull() & _c(mx).isNotNull(), clip(raw, F.lit(40.0), _c(mx)))


def expected_hr_legacy(rest, i, sev) -> Column:
    return _c(rest) + F.lit(110.0) * _c(i) + F.lit(30.0) * _c(sev)


def expected_hrv(i, sev) -> Column:
    return F.when(_c(i).isNotNull(), F.greatest(F.lit(5.0), F.lit(60.0) - F.lit(45.0) * _c(i))
                  * (F.lit(1.0) - F.lit(0.6) * _c(sev)))


def expected_hrv_legacy(i, sev) -> Column:
    return F.when(_c(i).isNotNull(), F.greatest(F.lit(5.0), F.lit(55.0) - F.lit(40.0) * _c(i))
                  * (F.lit(1.0) - F.lit(0.6) * _c(sev)))


def expected_resp(i) -> Column:
    return F.lit(14.0) + F.lit(22.0) * _c(i)


def expected_spo2(i) -> Column:
    return clip(F.lit(97.0) - F.lit(0.8) * _c(i), 94.0, 100.0)


def rate_factor(hr) -> Column:
    """sqrt(60 / HR); null for a null or non-positive HR."""
    hr = _c(hr).cast("double")
    return F.when(hr > 0, F.sqrt(F.lit(60.0) / hr))


def qtc(qt, hr) -> Column:
    """Rate-corrected QT (Bazett): QT / sqrt(60 / HR)."""
    return _c(qt).cast("double") / rate_factor(hr)


def expected_qt(sev, exp_hr) -> Column:
    return clip((F.lit(420.0) + F.lit(50.0) * _c(sev)) * rate_factor(exp_hr), 250.0, 600.0)


# --- Movement ---------------------------------------------------------------

# Cadence bands by intensity: (lower intensity bound, base steps, steps per unit).
STEP_BANDS = [
    (0.15, 0, 300),
    (0.35, 60, 200),
    (0.50, 90, 133),
    (0.65, 110, 267),
    (0.80, 150, 150),
]
REST_INTENSITY = 0.15


def expected_steps(i) -> Column:
    i = _c(i)
    expr = F.when(i < REST_INTENSITY, F.lit(0))
    for idx, (lo, base, slope) in enumerate(STEP_BANDS):
        steps = F.lit(base) + F.floor((i - F.lit(lo)) * F.lit(float(slope))).cast("int")
        if idx + 1 < len(STEP_BANDS):
            expr = expr.when(i < STEP_BANDS[idx + 1][0], steps)
        else:
            expr = expr.otherwise(steps)
    return F.when(i.isNotNull(), expr.cast("int"))


def intensity_from_steps(steps) -> Column:
    """Inverse of the cadence bands: 0 up to 5 steps, else lo + (s - base)/slope
    within the band the cadence falls in, capped at 1."""
    s = _c(steps)
    expr = F.when(s <= 5, F.lit(0.0))
    bands = sorted(STEP_BANDS, key=lambda b: b[1], reverse=True)
    for lo, base, slope in bands:
        expr = expr.when(s >= base, F.least(
            F.lit(1.0), F.lit(lo) + (s.cast("double") - F.lit(float(base))) / F.lit(float(slope))))
    return F.when(s.isNotNull(), expr)


def expected_accel(i) -> Column:
    i = _c(i)
    return (F.when(i < 0.15, F.lit(0.05))
            .when(i < 0.5, F.lit(0.2) + F.lit(1.4) * (i - F.lit(0.15)))
            .when(i.isNotNull(), F.lit(0.7) + F.lit(1.6) * (i - F.lit(0.5))))


# --- Temperature and skin conductance ----------------------------------------

def core_temp_raw(h, i) -> Column:
    """36.6 + 0.5 cos(2 pi (h - 17) / 24) + 0.8 i, before clamping."""
    return (F.lit(36.6) + F.lit(0.5) * F.cos(F.lit(2 * math.pi) * (_c(h) - F.lit(17.0)) / F.lit(24.0))
            + F.lit(0.8) * _c(i))


def skin_temp_raw(core_raw, i) -> Column:
    return _c(core_raw) - F.lit(3.5) + F.lit(0.6) * _c(i)


STRESS_INTENSITY = 0.80


def expected_eda(i, sev) -> Column:
    stress = F.when(_c(i) >= STRESS_INTENSITY, F.lit(3.0)).otherwise(F.lit(0.0))
    return clip(F.lit(3.0) + F.lit(4.0) * _c(i) + F.lit(5.0) * _c(sev) + stress, 0.5, 20.0)


# --- Activity ---------------------------------------------------------------

def activity_drive(a) -> Column:
    """Activity drive at activity hour ``a``: two daily peaks (8 h, 18 h)
    scaled by a wakefulness factor that ramps up 6-7 h and down 22-23 h."""
    a = _c(a)
    f = (F.when((a < 6.0) | (a >= 23.0), F.lit(0.05))
         .when(a < 7.0, F.lit(0.05) + F.lit(0.45) * (a - F.lit(6.0)))
         .when(a >= 22.0, F.lit(0.5) - F.lit(0.45) * (a - F.lit(22.0)))
         .otherwise(F.lit(0.5)))
    peaks = (F.lit(0.5) * F.exp(-F.pow(a - F.lit(8.0), 2) / F.lit(8.0))
             + F.lit(0.6) * F.exp(-F.pow(a - F.lit(18.0), 2) / F.lit(12.5)))
    return clip(peaks * (F.lit(0.5) + f), 0.0, 1.0)


# Activity mode upper intensity bounds, tested in order.
MODE_BOUNDS = [
    ("SEDENTARY", 0.35),
    ("WALKING", 0.55),
    ("RUNNING", 0.80),
]


def activity_mode(i, a) -> Column:
    """SLEEP below 0.15 at night (a < 6 or a >= 22.5), else by intensity."""
    i = _c(i)
    a = _c(a)
    expr = F.when(i.isNull(), F.lit(None).cast("string")).when(
        (i < 0.15) & ((a < 6.0) | (a >= 22.5)), F.lit("SLEEP"))
    for name, bound in MODE_BOUNDS:
        expr = expr.when(i < bound, F.lit(name))
    return expr.otherwise(F.lit("STRESS_EVENT"))


# --- Dawn phenomenon ----------------------------------------------------------

def dawn_degree(h) -> Column:
    """max(0, 1 - |h - 6| / 2): peaks at 06:00, zero before 04:00 and after 08:00."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(_c(h) - F.lit(6.0)) / F.lit(2.0))


def dawn_rise(h) -> Column:
    return F.lit(0.125) * dawn_degree(h)


def dawn_resistance(h) -> Column:
    return F.lit(1.0) + F.lit(0.3) * dawn_degree(h)


# Meal windows by UTC hour of day, [start, end), with nominal carbs in grams.
MEAL_WINDOWS = [
    ("breakfast", 7.0, 9.0, 45.0),
    ("lunch", 12.0, 14.0, 60.0),
    ("dinner", 18.0, 20.0, 65.0),
]


def circadian_drift(baseline, h, amplitude) -> Column:
    """``baseline`` with a daily drift of up to ``amplitude``: lowest at 03:00, highest at 15:00."""
    return _c(baseline) + _c(amplitude) * F.sin(F.lit(2 * math.pi / 24) * _c(h) - F.lit(0.75 * math.pi))


def meal_window(h) -> Column:
    h = _c(h)
    expr = None
    for name, start, end, _ in MEAL_WINDOWS:
        cond = (h >= start) & (h < end)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


# --- Trend arrows -----------------------------------------------------------

def trend_arrow(rate) -> Column:
    """Glucose trend from the change per minute, thresholds tested in order."""
    r = _c(rate)
    return (F.when(r > 5, F.lit("RISING_QUICKLY"))
            .when(r > 2, F.lit("RISING"))
            .when(r < -5, F.lit("FALLING_QUICKLY"))
            .when(r < -2, F.lit("FALLING"))
            .when(r.isNotNull(), F.lit("STABLE")))


def clean_text(s) -> Column:
    """Trimmed, upper-cased label."""
    return F.upper(F.trim(_c(s)))


# --- Bolus ------------------------------------------------------------------

def formula_bolus(carbs, glucose, grams_per_unit: float = 15.0,
                  correction_factor: float = 50.0, target: float = 100.0) -> Column:
    """Standard meal plus correction dose rounded half-to-even to 0.5 U:
    carbs / grams_per_unit + max(0, glucose - target) / correction_factor.

    A missing glucose contributes no correction. Carbs are divided, not
    multiplied by a reciprocal, so exact halves stay exact before rounding.
    """
    correction = F.coalesce(
        F.greatest(F.lit(0.0), _c(glucose).cast("double") - F.lit(target)) / F.lit(correction_factor),
        F.lit(0.0))
    raw = _c(carbs) / F.lit(grams_per_unit) + correction
    return F.greatest(F.lit(0.0), F.bround(F.lit(2.0) * raw, 0) / F.lit(2.0))


# --- Insulin action kernel ----------------------------------------------------

ACTION_WINDOW = 60  # minutes a dose keeps acting
ACTION_PEAK = 45.0  # minutes after the dose of peak action
ACTION_SPREAD = 450.0  # divisor of the squared distance from the peak


def action_weight(age: int, wrap_age_zero: bool = True) -> float:
    """Weight of a dose ``age`` minutes old; age 0 counts as 60 unless told otherwise."""
    a = ACTION_WINDOW if age == 0 and wrap_age_zero else age
    return math.exp(-((a - ACTION_PEAK) ** 2) / ACTION_SPREAD)
