"""Record layouts for the feeds. Files have no header, so fields are mapped by position."""

from typing import Literal

# The fields of a full impression line, in file order.
IMPRESSION_FIELDS = tuple("""
    time userid advertiserid orderid lineitemid creativeid creativeversion creativesize adunitid
    customtargeting domain countryid country regionid region metroid metro cityid city
    postalcodeid postalcode browserid browser osid os osversion bandwidthid bandwidth timeusec
    audiencesegmentids product requestedadunitsizes bandwidthgroupid mobiledevice
    mobilecapability mobilecarrier iscompanion targetedcustomcriteria devicecategory
    isinterstitial eventtimeusec2 yieldgroupnames yieldgroupcompanyid mobileappid requestlanguage
    dealid dealtype adxaccountid sellerreserveprice buyer advertiser anonymous impressionid
    """.split())

# The small feed has the first 28 impression fields, followed by the impression id.
SMALL_IMPRESSION_FIELDS = (*IMPRESSION_FIELDS[:28], "impressionid")

# The fields of the dimension and staff files, in file order.
COUNTRY_FIELDS = (
    "countryid",
    "countryabbrev",
    "countryname",
    "countrylocale",
    "countrycurrency",
)
ADVERTISER_FIELDS = (
    "advertiserid",
    "advertisername",
    "advertisertype",
    "advertiserregion",
)
DEPARTMENT_FIELDS = ("dept_id", "dept_name", "dept_start_year")
EMPLOYEE_FIELDS = (
    "emp_id",
    "emp_name",
    "emp_dept",
    "emp_country",
    "emp_gender",
    "emp_birth_year",
    "emp_salary",
)

SourceKind = Literal["impression", "advertiser", "country"]

SOURCE_FIELDS = {
    "impression": IMPRESSION_FIELDS,
    "advertiser": ADVERTISER_FIELDS,
    "country": COUNTRY_FIELDS,
}

# Target table schemas for the dimension loaders.
COUNTRY_SCHEMA = (
    "countryid:INTEGER, countryabbrev:STRING, countryname:STRING, "
    "countrylocale:STRING, countrycurrency:STRING"
)
ADVERTISER_SCHEMA = "advertiserid:INTEGER, advertisername:STRING, advertisertype:STRING, advertiserregion:STRING"

# Attribute columns of the warehouse's advertiser table.
ADVERTISER_ATTRIBUTES = ("advertiser_name", "advertiser_type", "advertiser_region")

# Scalar and string-array fields of a country catalogue entry.
CATALOGUE_VALUES = ("alpha2", "alpha3", "emoji", "ioc", "name", "status")
CATALOGUE_ARRAYS = ("countryCallingCodes", "currencies", "languages")

# Glob for completed impression files; in-progress files have a different extension.
IMPRESSION_FILE_PATTERN = "impressions_data*.csv"

# Window duration for traffic counts.
WINDOW_SECONDS = 15

# A user's session ends after an inactivity gap longer than this.
SESSION_GAP_SECONDS = 30 * 60
