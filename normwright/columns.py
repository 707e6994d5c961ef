"""Column names, sheet headers, keys and resource types for schedule exports and bills of quantities."""

MATERIAL = "material"
LABOR = "labor"
NONLABOR = "nonlabor"
DERIVED_TYPES = (LABOR, NONLABOR)

# Columns of an assignments export. `user_field_130` holds the BOQ item.
KEY_TEXT_COLUMNS = ("task_id", "rsrc_id", "rsrc_type", "user_field_130")
QUANTITY_COLUMNS = ("target_qty", "act_qty", "remain_qty")
COST_COLUMNS = ("target_cost", "act_cost", "remain_cost")
OPTIONAL_TEXT_COLUMNS = (
    "role_id",
    "acct_id",
    "rsrc__rsrc_name",
    "user_field_131",
    "delete_record_flag",
)
STATUS_COLUMN = "task__status_code"
ASSIGNMENT_COLUMNS = (*KEY_TEXT_COLUMNS, *QUANTITY_COLUMNS)

# Columns of a norms table.
NORM_KEY = ("boq_item", "resource_id")
NORM_COLUMNS = (*NORM_KEY, "norm")

# Maps each quantity column to its derived demand column.
QUANTITY_TO_UNITS_COLUMN = {
    "target_qty": "target_units",
    "act_qty": "act_units",
    "remain_qty": "remain_units",
}

# The work key identifies one BOQ item within one activity. Snapshots are compared by activity and resource.
WORK_KEY = ("task_id", "boq_item")
SNAPSHOT_KEY = ("task_id", "rsrc_id")

# Join keys from an assignment to material totals and norms, as (assignment column, other column).
ITEM_JOIN_KEY = ("user_field_130", "boq_item")
RESOURCE_JOIN_KEY = ("rsrc_id", "resource_id")
WORK_JOIN_KEYS = ("task_id", ITEM_JOIN_KEY)
NORM_JOIN_KEYS = (ITEM_JOIN_KEY, RESOURCE_JOIN_KEY)

# Sheet headers by column name. Exports use their column names as headers, except for the status column.
STATUS_HEADER = "TASK__status_code"
BOQ_HEADERS = {
    "boq_item": "BOQ Item No.",
    "resource_id": "Resource ID",
    "norm": "Qty/Unit (Norms)",
    "resource_type": "Resource Type",
}
REPORT_HEADERS = {
    "task_id": "Activity ID",
    "rsrc_id": "Resource ID",
    "rsrc_type": "Resource Type",
    "user_field_130": "BOQ Item No.",
    "target_qty": "Budgeted Units",
    "act_qty": "Actual Units",
    "remain_qty": "Remaining Units",
}

# Maps export columns to their names in the staging table that analysts query.
LOGICAL_NAMES = {
    "task_id": "activity_id",
    "rsrc_id": "resource_id",
    "rsrc_type": "resource_type",
    "user_field_130": "boq_item",
    "target_qty": "budgeted_units",
    "act_qty": "actual_units",
    "remain_qty": "remaining_units",
}

# Absolute tolerance for comparing quantities; smaller magnitudes are treated as zero.
TOLERANCE = 1e-6
