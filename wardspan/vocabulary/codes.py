"""The search terms and OMOP concept IDs that define the study's variables."""

# Name substrings that identify intensive-care procedures, and the vocabularies to search.
ICU_PROCEDURE_TERMS = (
    "mechanical ventilation",
    "endotracheal intubation",
    "insertion of arterial line",
    "arterial catheter",
    "central venous catheter",
    "central line insertion",
)
PROCEDURE_VOCABULARIES = ("SNOMED", "CPT4", "HCPCS")

# Vasopressor ingredients, and the concept classes to include for their products.
VASOPRESSOR_INGREDIENTS = (
    "norepinephrine",
    "noradrenaline",
    "epinephrine",
    "adrenaline",
    "dopamine",
    "phenylephrine",
    "vasopressin",
    "dobutamine",
)
VASOPRESSOR_CLASSES = (
    "Ingredient",
    "Clinical Drug",
    "Branded Drug",
    "Clinical Dose Group",
    "Branded Dose Group",
)

# Name substring that identifies intravenous routes.
IV_ROUTE_TERM = "intraven"

# The comorbidities, in the order of the cohort's columns.
COMORBIDITIES = (
    "diabetes",
    "hypertension",
    "heart_failure",
    "copd",
    "cancer",
    "sepsis",
    "malnutrition",
    "vte",
    "aki",
    "endstage_renal_failure",
    "liver_cirrhosis",
    "ischemic_stroke",
)

# The protocol's concept IDs in ascending order, used when a source has no code_list table.
# Insulin and glucose are matched directly; the comorbidity lists contain ancestor concepts.
PROTOCOL_CODE_LISTS = {
    "insulin": [
        1361675,
        1361676,
        1502905,
        1550023,
        1567198,
        1586346,
        1590165,
        1596977,
        19012266,
        19012507,
        19012678,
        19012679,
        19058398,
        19078552,
        19078554,
        19078555,
        19078556,
        19078557,
        19078559,
        19090249,
        35749499,
        40166274,
        46221581,
        46234049,
    ],
    "glucose": [
        82947,
        2212359,
        3000483,
        3004077,
        3004501,
        3011424,
        3014053,
        3031266,
        3033408,
        3034962,
        3037110,
        3044242,
        4144235,
        4149519,
        44816672,
    ],
    "diabetes": [201820, 201826, 4193704],
    "hypertension": [
        192680,
        316866,
        319826,
        320128,
        4013643,
        4322024,
        4339214,
        35207668,
    ],
    "heart_failure": [
        314378,
        315295,
        319034,
        439846,
        443587,
        1326606,
        1326608,
        1569178,
        4014159,
        4233424,
        4242669,
        35207669,
        35207670,
        35207673,
        35207793,
        37309625,
        40480603,
        40481042,
        44782718,
        44782719,
        44782733,
        45533456,
        45576878,
        45586587,
    ],
    "copd": [255573, 4110056, 35208024, 35208025],
    "cancer": [439847, 443392],
    "sepsis": [
        132797,
        4102318,
        35205553,
        36716312,
        37163131,
        37312594,
        37394658,
        40486631,
        40487059,
        40487064,
        40487616,
        40489907,
        40489908,
        40489909,
        40489910,
        40489912,
        40491960,
        40491961,
        40493038,
        40493415,
        45532833,
        45548977,
        45552179,
        45577803,
        45595586,
        46269946,
    ],
    "malnutrition": [
        436078,
        437832,
        4096196,
        4098458,
        4101278,
        4156515,
        4233565,
        35206967,
        35206968,
    ],
    "vte": [
        193512,
        198446,
        201730,
        375557,
        432656,
        440417,
        1553749,
        4006294,
        4108356,
        4110190,
        4170620,
        4213731,
        4258295,
        4274969,
        4327889,
        4337373,
        35207867,
        40479606,
        40480461,
        40481089,
        43530605,
        44782732,
        45533441,
        45538453,
        45538456,
        45572084,
        45601094,
        45768439,
        45772786,
    ],
    "aki": [197320],
    "endstage_renal_failure": [4030520],
    "liver_cirrhosis": [4064161],
    "ischemic_stroke": [4310996],
}
