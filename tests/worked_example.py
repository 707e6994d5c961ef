"""A synthetic schedule small enough to verify by hand. Material totals are (120, 40, 80) for T1 and (0, 0, 0) for T3."""

ASSIGNMENT_SCHEMA = """row_id bigint, proj_id string, task_id string, rsrc_id string, rsrc_type string,
    TASK__status_code string, user_field_130 string, target_qty string, act_qty string, remain_qty string"""
ASSIGNMENTS = [
    (1, "P1", " T1 ", "M1", "Material", None, "B1", "100", "40", "60"),
    (2, "P1", "T1", "M2", "MATERIAL ", "In Progress", "B1", "20", "tbd", "20"),
    (3, "P1", "T1", "E1", "Nonlabor", "Completed", "B1", "7", "7", "7"),
    (4, "P1", "T1", "E9", "nonlabor", "Completed", "B1", "5", "5", "5"),
    (5, "P1", "T2", "E1", "Nonlabor", "Not Started", "B1", "3", "3", "3"),
    (6, "P2", "T3", "M1", "Material", None, "B2", "tbd", None, None),
    (7, "P2", "T3", "E2", "Nonlabor", None, "B2", "9", "9", "9"),
    (8, "P2", "T4", "L9", "Labor", "Completed", None, "8", "8", "0"),
]

NORM_SCHEMA = "row_id bigint, boq_item string, resource_id string, resource_type string, norm string"
NORMS = [
    (1, "B1", "E1", "nonlabor", "0.5"),
    (2, "B1", "L1", " LABOR", "2"),
    (3, "B2", "E2", "Nonlabor", "4"),
]
DUPLICATE_NORM = (4, "B1", "E1", "Nonlabor", "1")
INVALID_TYPE_NORM = (5, "B2", "E7", "non-labor", "1")
