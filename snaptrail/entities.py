"""The six business entities synced from the capability workbook.

Column lists are the stored main tables in table order. Context columns are
listed in change-log order; labels and tags are the values written for new and
deleted rows.
"""

from __future__ import annotations

from .spec import EntitySpec

ACCOUNTS = EntitySpec(
    name="accounts",
    columns=(
        "uuid", "account_last_update_date", "account_nasscom_status",
        "account_nasscom_member_status", "account_data_coverage", "account_source",
        "account_type", "account_global_legal_name", "account_about", "account_hq_address",
        "account_hq_city", "account_hq_state", "account_hq_zip_code", "account_hq_country",
        "account_hq_region", "account_hq_boardline", "account_hq_website",
        "account_hq_linkedin_link", "account_hq_key_offerings",
        "account_key_offerings_source_link", "account_hq_sub_industry", "account_hq_industry",
        "account_primary_category", "account_primary_nature", "account_hq_forbes_2000_rank",
        "account_hq_fortune_500_rank", "account_hq_company_type", "account_hq_revenue",
        "account_hq_revenue_range", "account_hq_fy_end", "account_hq_revenue_year",
        "account_hq_revenue_source_type", "account_hq_revenue_source_link",
        "account_hq_employee_count", "account_hq_employee_range",
        "account_hq_employee_source_type", "account_hq_employee_source_link",
        "account_center_employees", "account_center_employees_range", "years_in_india",
        "account_first_center_year", "account_comments", "account_coverage",
    ),
    context=("account_global_legal_name",),
    label="account_global_legal_name",
    new_tag="NEW_ACCOUNT",
    deleted_tag="DELETED_ACCOUNT",
    primary_key="uuid",
    log_table="account_main_change_log",
)

CENTERS = EntitySpec(
    name="centers",
    columns=(
        "uuid", "last_update_date", "cn_unique_key", "account_global_legal_name",
        "center_status", "center_inc_year", "announced_year", "announced_month",
        "center_inc_year_notes", "center_inc_year_updated_link", "center_timeline",
        "center_end_year", "center_account_website", "center_name", "center_business_segment",
        "center_business_sub_segment", "center_management_partner", "center_jv_status",
        "center_jv_name", "center_type", "center_focus", "center_source_link", "center_website",
        "center_linkedin", "center_address", "center_city", "center_state", "center_zip_code",
        "center_country", "center_country_iso2", "lat", "lng", "center_region",
        "center_boardline", "center_employees", "center_employees_range",
        "center_employees_range_source_link", "center_services", "center_first_year",
        "center_comments",
    ),
    context=("cn_unique_key", "account_global_legal_name"),
    label="center_name",
    new_tag="NEW_CENTER",
    deleted_tag="DELETED_CENTER",
    primary_key="cn_unique_key",
    log_table="center_main_change_log",
)

FUNCTIONS = EntitySpec(
    name="functions",
    columns=("uuid", "cn_unique_key", "function_name"),
    context=("cn_unique_key", "function_name"),
    label="function_name",
    new_tag="NEW_FUNCTION_ROW",
    deleted_tag="DELETED_FUNCTION_ROW",
    batch_size=500,
    log_table="function_main_change_log",
)

PROSPECTS = EntitySpec(
    name="prospects",
    columns=(
        "uuid", "last_update_date", "account_global_legal_name", "center_name",
        "prospect_full_name", "prospect_first_name", "prospect_last_name", "prospect_title",
        "prospect_department", "prospect_level", "prospect_linkedin_url", "prospect_email",
        "prospect_city", "prospect_state", "prospect_country",
    ),
    context=("account_global_legal_name", "center_name", "prospect_full_name"),
    label="prospect_full_name",
    new_tag="NEW_PROSPECT_ROW",
    deleted_tag="DELETED_PROSPECT_ROW",
    batch_size=500,
    log_table="prospect_main_change_log",
)

SERVICES = EntitySpec(
    name="services",
    columns=(
        "uuid", "last_update_date", "account_global_legal_name", "cn_unique_key",
        "center_name", "center_type", "center_focus", "center_city", "primary_service",
        "focus_region", "service_it", "service_erd", "service_fna", "service_hr",
        "service_procurement", "service_sales_marketing", "service_customer_support",
        "service_others", "software_vendor", "software_in_use",
    ),
    context=("account_global_legal_name", "cn_unique_key", "center_name"),
    label="primary_service",
    new_tag="NEW_SERVICE_ROW",
    deleted_tag="DELETED_SERVICE_ROW",
    log_table="service_main_change_log",
)

TECH = EntitySpec(
    name="tech",
    columns=(
        "uuid", "account_global_legal_name", "cn_unique_key", "software_in_use",
        "software_vendor", "software_category",
    ),
    context=("account_global_legal_name", "cn_unique_key", "software_in_use"),
    label="software_in_use",
    new_tag="NEW_TECH_ROW",
    deleted_tag="DELETED_TECH_ROW",
    batch_size=500,
    log_table="tech_main_change_log",
)

ENTITIES: dict[str, EntitySpec] = {
    s.name: s for s in (ACCOUNTS, CENTERS, FUNCTIONS, PROSPECTS, SERVICES, TECH)
}

ALL_TAGS: tuple[str, ...] = tuple(t for s in ENTITIES.values() for t in s.tags)
NEW_TAGS: tuple[str, ...] = tuple(s.new_tag for s in ENTITIES.values())
DELETED_TAGS: tuple[str, ...] = tuple(s.deleted_tag for s in ENTITIES.values())
