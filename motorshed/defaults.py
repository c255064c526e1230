"""Shipped parameter values of the model.

These are the defaults of the keyword arguments throughout the package. They
must equal the values of the original application for results to match.
"""

from __future__ import annotations

# Planning region label of the modelled zones.
REGION = "CORE"

# State code (FIPS) of the modelled state in the Smart Location extract.
STATE_FIPS = 25

# Names of the two cores of the exported composite region matrices.
AUTO_CORE = "CongTime"
TRANSIT_CORE = "TotalTime"

# Travel-time thresholds in minutes for the job accessibility shares.
AUTO_THRESHOLDS = (10, 30)
TRANSIT_THRESHOLDS = (30,)

# Periods of the statewide skims.
AM = "AM"
PM = "PM"

# Target jobs per resident used by the job-population balance.
JOBS_PER_RESIDENT = 0.2

# Household fields carried from the person file into the model input.
HOUSEHOLD_FIELDS = ("hid", "blockgroup_id", "block_id", "persons", "workers", "hh_inc")

# Household size flags for 1, 2, 3, 4 and 5+ persons.
SIZE_FLAGS = ("hhsize_cat1", "hhsize_cat2", "hhsize_cat3", "hhsize_cat4", "hhsize_cat5")

# Worker flags for 0, 1, 2 and 3+ workers.
WORKER_FLAGS = ("employed_cat0", "employed_cat1", "employed_cat2", "employed_cat3")

# Income band flags and the upper bound of each band; the first band starts at 0.
INCOME_FLAGS = ("hhinc_cat1", "hhinc_cat2", "hhinc_cat3", "hhinc_cat4")
INCOME_BREAKS = (35000, 75000, 125000, 9999999)

# Income below which a household counts as low income.
LOW_INCOME_CUT = 35000

# Vehicle class flags for 0, 1, 2 and 3+ vehicles.
VEHICLE_FLAGS = ("hh_veh0", "hh_veh1", "hh_veh2", "hh_veh3p")

# The 17 flags weighted by the block split and totalled per zone.
TOTAL_FLAGS = SIZE_FLAGS + WORKER_FLAGS + INCOME_FLAGS + VEHICLE_FLAGS

# Weight column of the block-to-zone split crosswalk.
SPLIT_WEIGHT = "area_fct"

# Shipped Poisson vehicle-ownership coefficients, in evaluation order; the
# first term is the constant.
SHIPPED_COEFFICIENTS = (
    ("intercept", -0.09),
    ("hhsize_cat1", 0.5648),
    ("hhsize_cat2", 0.4679),
    ("hhsize_cat3", 0.5256),
    ("hhsize_cat4", 0.5206),
    ("employed_cat0", 0.4885),
    ("employed_cat1", 0.08804),
    ("employed_cat2", 0.1935),
    ("dum_income", -0.2752),
    ("actden", -0.00597),
    ("intden", -0.00064),
    ("pct4way", -0.00083),
    ("pctemp10a", -0.00065),
    ("pctemp30a", -0.00094),
    ("pctemp30t", -0.00108),
)

# Largest dimension table, in rows, that a join may broadcast; larger tables
# are shuffled and adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000

# Salt values of a shuffled dimension join: the dimension is copied this many
# times so that the rows of any one key (say a block holding a third of all
# households) are spread over as many tasks.
SALT_BUCKETS = 16

# How fast commuting falls with each minute of auto travel time.
COMMUTE_DECAY = 0.1
