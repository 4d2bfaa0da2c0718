"""Coded risk groups for flu vaccination, as rows of a cohort rule table.

Each row: group, option, cluster, cluster that undoes it, months before the end
of the campaign from which events count (None: ever).  Everyone from six months
of age is eligible through these groups.
"""

FLU_GROUP_RULES = (
    ("care_home", 1, "CARE_HOME", "OTHER_RES", None),
    ("homeless", 1, "HOMELESS", "OTHER_RES", None),
    ("carer", 1, "CARER", None, None),
    ("care_worker", 1, "CARE_WORKER", None, None),
    ("immunosuppressed", 1, "IMMSUP_DX", None, None),
    ("immunosuppressed", 2, "IMMSUP_DRUG", None, 6),
    ("immunosuppressed", 3, "IMMSUP_ADM", None, 36),
    ("immunosuppressed", 4, "CHEMO", None, 6),
    ("chronic_respiratory", 1, "RESP_DX", None, None),
    ("chronic_liver", 1, "CLD_DX", None, None),
    ("no_spleen", 1, "SPLEEN_DX", None, None),
    ("learning_disability", 1, "LD_DX", "LD_RES", None),
)
MIN_AGE_MONTHS = 6
