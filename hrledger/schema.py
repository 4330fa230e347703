"""Column layouts of the employee master-data feeds, tables and exports.

Everything here is configuration: the operators take column lists as
arguments, and these lists are the employee-feed instance of them.
"""

from __future__ import annotations

import datetime as _dt

# HR feed: (field name as the source sends it, stored column, stored type),
# in the order of the stored HR raw/stage/increment tables.
HR_FIELDS: list[tuple[str, str, str]] = [
    ("Employee_ID", "employee_id", "int"),
    ("User_name", "user_name", "string"),
    ("First_Name", "first_name", "string"),
    ("Middle_Name", "middle_name", "string"),
    ("Last_Name", "last_name", "string"),
    ("Preferred_Name_-_First_Name", "preferred_name_first_name", "string"),
    ("Preferred_Name_-_Middle_Name", "preferred_name_middle_name", "string"),
    ("Preferred_Last_Name", "preferred_name_last_name", "string"),
    ("Phone_Number", "phone_number", "string"),
    ("Home_Phone_Number", "home_phone_number", "string"),
    ("primary_Work_Email", "primary_work_email", "string"),
    ("Location", "location", "string"),
    ("Location_Address_-_Country", "location_address_country", "string"),
    ("Location_Reference_ID", "location_reference_id", "string"),
    ("Position_ID", "position_id", "int"),
    ("Position_Title", "position_title", "string"),
    ("Previous_System_ID", "previous_system_id", "string"),
    ("Is_Manager", "is_manager", "string"),
    ("Hire_Date", "hire_date", "timestamp"),
    ("Original_Hire_Date", "original_hire_date", "timestamp"),
    ("Job_Classification_ID", "job_classification_id", "string"),
    ("Job_Code", "job_code", "string"),
    ("Job_Family", "job_family", "string"),
    ("Job_Family_Group", "job_family_group", "string"),
    ("Active_Status", "active_status", "string"),
    ("Contract_End_Date", "contract_end_date", "timestamp"),
    ("Manager_Employee_ID", "manager_employee_id", "int"),
    ("Supervisory_Org_Name", "supervisory_org_name", "string"),
    ("Supervisory_Organization_-_ID", "supervisory_organization_id", "string"),
    ("Cost_Center_ID", "cost_center_id", "string"),
    ("Cost_Center", "cost_centre", "string"),
    ("Cost_Center_Name", "cost_center_name", "string"),
    ("Contingent_Worker_Supplier", "contingent_worker_supplier", "string"),
    ("Time_Type", "time_type", "string"),
    ("Worker_Type", "worker_type", "string"),
    ("Worker_Sub-Type", "worker_sub_type", "string"),
]

HR_KEY = "employee_id"
HR_COLUMNS = [c for _, c, _ in HR_FIELDS]
HR_TYPES = {c: t for _, c, t in HR_FIELDS}
HR_PAYLOAD = [c for c in HR_COLUMNS if c != HR_KEY]
HR_STRING_PAYLOAD = [c for c in HR_PAYLOAD if HR_TYPES[c] == "string"]
HR_INT_COLUMNS = [c for c in HR_COLUMNS if HR_TYPES[c] == "int"]
HR_TS_COLUMNS = [c for c in HR_COLUMNS if HR_TYPES[c] == "timestamp"]
# Lineage added when a delivery is landed.
HR_LINEAGE = ["load_datetime", "file_name", "record_no", "datepart"]
HR_STORED = HR_COLUMNS + HR_LINEAGE

# Identity feed: (source field, stored column, stored type), source order.
IDENTITY_FIELDS: list[tuple[str, str, str]] = [
    ("ID", "id", "int"),
    ("USER_ID", "user_id", "string"),
    ("IDC_ID", "idc_id", "string"),
    ("FIRST_NAME", "first_name", "string"),
    ("MIDDLENAME", "middlename", "string"),
    ("LAST_NAME", "last_name", "string"),
    ("PREFERREDFIRSTNAME", "preferred_firstname", "string"),
    ("PREFERREDMIDDLENAME", "preferred_middlename", "string"),
    ("PREFERREDLASTNAME", "preferred_lastname", "string"),
    ("PHONE", "phone", "string"),
    ("EMAIL_ADDRESS", "email_address", "string"),
    ("ALT_EMAIL", "alt_email", "string"),
    ("LOCATION", "location_", "string"),
    ("ADDRESS", "address", "string"),
    ("DEPARTMENT", "department", "string"),
    ("TITLE", "title", "string"),
    ("BUSINESS_UNIT_ID", "business_unit_id", "string"),
    ("CONTINGENTWORKERTYPE", "contingent_workertype", "string"),
    ("JML_STATUS", "jml_status", "string"),
    ("JOB_STATUS", "job_status", "string"),
    ("AVAILABILITY_STATUS", "availability_status", "string"),
    ("HIRE_DATE", "hire_date", "string"),
    ("TERMINATION_DATE", "termination_date", "string"),
    ("IS_TERMINATED", "is_terminated", "string"),
    ("CREATION_DATE", "creation_date", "string"),
    ("DELETION_DATE", "deletion_date", "string"),
    ("SAMACCOUNTNAME", "samaccount_name", "string"),
    ("SUPERVISOR_ID", "supervisor_id", "string"),
    ("SUPERVISOR_ID_NAME", "supervisor_id_name", "string"),
    ("BACKUP_SUPERVISOR", "backup_supervisor", "string"),
    ("BACKUP_SUPERVISOR_NAME", "backup_supervisor_name", "string"),
    ("EXCEPTION_COUNT", "exception_count", "string"),
    ("UNIQUE_ID", "unique_id", "string"),
    ("UPN", "upn", "string"),
    ("ADD_STATE", "add_state", "string"),
    ("REMOVE_STATE", "remove_state", "string"),
    ("NOTUSED", "notused", "string"),
    ("NOTUSED1", "notused1", "string"),
    ("VIOLATION_COUNT", "violation_count", "string"),
    ("WORKERTYPE", "worker_type", "string"),
    ("Load_Datetime", "load_datetime", "timestamp"),
]
IDENTITY_SOURCE = [s for s, _, _ in IDENTITY_FIELDS]
IDENTITY_STORED = [c for _, c, _ in IDENTITY_FIELDS] + ["file_name", "datepart"]

# Curated type-2 history: key, the 49 carried attributes, then version columns.
HISTORY_ATTRS: list[tuple[str, str]] = [
    ("first_name", "string"),
    ("middle_name", "string"),
    ("last_name", "string"),
    ("preferred_first_name", "string"),
    ("preferred_middle_name", "string"),
    ("preferred_last_name", "string"),
    ("user_name", "string"),
    ("phone_number", "string"),
    ("home_phone_number", "string"),
    ("office_address", "string"),
    ("email_work", "string"),
    ("primary_work_email", "string"),
    ("location", "string"),
    ("location_code", "string"),
    ("location_address_country", "string"),
    ("location_reference_id", "string"),
    ("drop_code", "string"),
    ("affiliate", "string"),
    ("hub", "string"),
    ("position_id", "int"),
    ("position_title", "string"),
    ("previous_system_id", "string"),
    ("domain", "string"),
    ("is_manager", "string"),
    ("hire_date", "timestamp"),
    ("original_hire_date", "timestamp"),
    ("job_title", "string"),
    ("job_classification_id", "string"),
    ("job_code", "string"),
    ("job_family", "string"),
    ("job_family_group", "string"),
    ("active_status", "string"),
    ("contract_end_date", "timestamp"),
    ("supplier", "string"),
    ("secondary_vendor", "string"),
    ("manager_employee_id", "int"),
    ("supervisory_org_name", "string"),
    ("supervisory_organization_id", "string"),
    ("time_type", "string"),
    ("worker_type", "string"),
    ("cost_center_id", "string"),
    ("cost_centre", "string"),
    ("cost_center_name", "string"),
    ("worker_sub_type", "string"),
    ("contingent_worker_supplier", "string"),
    ("currently_active", "string"),
    ("retiree", "string"),
    ("rsa_unique_personel_id", "string"),
    ("rsa_email_work", "string"),
]
CARRIED = [c for c, _ in HISTORY_ATTRS]
CARRIED_TYPES = dict(HISTORY_ATTRS)
BATCH_COLUMNS = [HR_KEY] + CARRIED + ["active_ind", "load_datetime", "datepart"]
HISTORY_COLUMNS = (
    [HR_KEY]
    + CARRIED
    + ["active_ind", "effective_startdate", "effective_enddate", "load_datetime", "datepart"]
)
HISTORY_TYPES = {
    HR_KEY: "int",
    **CARRIED_TYPES,
    "active_ind": "string",
    "effective_startdate": "timestamp",
    "effective_enddate": "timestamp",
    "load_datetime": "timestamp",
    "datepart": "date",
}

# Placeholder columns of the consolidated layout: always one space, never
# taken from a feed.
PLACEHOLDERS = [
    "location_code",
    "drop_code",
    "affiliate",
    "hub",
    "domain",
    "supplier",
    "secondary_vendor",
    "contingent_worker_supplier",
    "currently_active",
    "retiree",
]
PLACEHOLDER_VALUE = " "

# Consolidated columns filled from the HR feed under another name.
HR_TO_CONSOLIDATED = {
    "preferred_name_first_name": "preferred_first_name",
    "preferred_name_middle_name": "preferred_middle_name",
    "preferred_name_last_name": "preferred_last_name",
}
# Consolidated columns filled from the identity feed (source field names).
IDENTITY_TO_CONSOLIDATED = {
    "office_address": "ADDRESS",
    "email_work": "EMAIL_ADDRESS",
    "rsa_email_work": "EMAIL_ADDRESS",
    "rsa_unique_personel_id": "UPN",
}

# Text that means "no value" in the HR feed, compared after upper-casing.
NULL_TOKENS = ["NULL"]
ACTIVE_FLAG = "Y"
CLOSED_FLAG = "N"
OPEN_END = _dt.datetime(9999, 12, 31, 0, 0, 0)
DEFAULT_MARK = _dt.datetime(1900, 1, 1, 0, 0, 0)

# Control log layout and the feed labels used in it.
CONTROL_COLUMNS = ["business_name", "table_name", "stage", "raw_load_tm", "load_txn_tm"]
HR_FEED = ("HR", "hr_stage", "raw")
IDENTITY_FEED = ("IDENTITY", "identity_stage", "raw")


def struct_schema(columns: list[str], types: dict[str, str]):
    """A Spark schema from column names and type names."""
    from pyspark.sql import types as T

    names = {"int": T.IntegerType(), "string": T.StringType(), "timestamp": T.TimestampType(),
             "date": T.DateType(), "long": T.LongType(), "bigint": T.LongType()}
    return T.StructType([T.StructField(c, names[types[c]], True) for c in columns])


HR_STORED_TYPES = {**HR_TYPES, "load_datetime": "timestamp", "file_name": "string", "record_no": "int", "datepart": "date"}
IDENTITY_STORED_TYPES = {**{c: t for _, c, t in IDENTITY_FIELDS}, "file_name": "string", "datepart": "date"}
BATCH_TYPES = {c: HISTORY_TYPES[c] for c in BATCH_COLUMNS}
CONTROL_TYPES = {"business_name": "string", "table_name": "string", "stage": "string", "raw_load_tm": "timestamp",
                 "load_txn_tm": "timestamp"}
