"""Published reference values the jobs use as data.

Each table is small, fixed and public; jobs turn them into tiny DataFrames
(bounded by the length of these lists, never by the data) and join them.
"""

from __future__ import annotations

# Staff cost per minute of patient contact, GBP, by practitioner role group
# (PSSRU Unit Costs of Health and Social Care 2024, prices of fiscal year 2023-24).
# Roles without a published rate here (administrative, other) are not costed.
COST_PER_MINUTE_GBP = {
    "GP": 3.70,
    "Nurse": 0.78,
    "Pharmacist": 0.95,
    "Healthcare Assistant": 0.65,
    "Physiotherapist": 0.95,
}

# The fiscal year whose prices the unit costs above are stated in.
UNIT_COST_BASE_FISCAL_YEAR = 2023

# HM Treasury GDP deflator by fiscal year start (2024-25 = 100); 2025 onwards are forecasts.
GDP_DEFLATOR = {
    2000: 54.3697, 2001: 55.4597, 2002: 56.6000, 2003: 57.9885, 2004: 59.7172,
    2005: 61.3576, 2006: 63.2017, 2007: 64.4380, 2008: 66.8397, 2009: 67.7042,
    2010: 68.8561, 2011: 70.3261, 2012: 71.5454, 2013: 73.0337, 2014: 74.0662,
    2015: 74.5804, 2016: 76.0754, 2017: 77.0388, 2018: 78.7948, 2019: 80.8738,
    2020: 85.1002, 2021: 85.3036, 2022: 91.2996, 2023: 96.1117, 2024: 100.0000,
    2025: 103.2388, 2026: 105.3095, 2027: 107.3546, 2028: 109.3571, 2029: 111.3959,
    2030: 113.6416,
}

# 2013 European Standard Population weights by age band (lower bound, upper bound, weight);
# the weights sum to 100,000.  The last band is open-ended.
ESP_2013 = (
    (0, 0, 1000), (1, 4, 4000), (5, 9, 5500), (10, 14, 5500), (15, 19, 5500),
    (20, 24, 6000), (25, 29, 6000), (30, 34, 6500), (35, 39, 7000), (40, 44, 7000),
    (45, 49, 7000), (50, 54, 7000), (55, 59, 6500), (60, 64, 6000), (65, 69, 5500),
    (70, 74, 5000), (75, 79, 4000), (80, 84, 2500), (85, 89, 1500), (90, 94, 800),
    (95, None, 200),
)

# BNF prefixes of the drug classes used by prescribing rules.
DRUG_CLASS_BNF_PREFIXES = {
    "ace_inhibitor": ("0205051",),
    "arb": ("0205052",),
    "allergy": ("0304",),
    "antibacterial": ("0501",),
    "anticoagulant": ("020802",),
    "antidepressant": ("0403",),
    "antiplatelet": ("0209",),
    "antipsychotic": ("040201", "040202"),
    "beta_blocker": ("0204",),
    "glycoside": ("020101",),
    "diabetes": ("0601",),
    "inhaled_corticosteroid": ("0302",),
    "lithium": ("040203",),
    "statin": ("021201",),
}
