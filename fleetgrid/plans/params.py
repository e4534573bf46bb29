"""Parameters of the standard job runs."""

# Inspection box in degrees, all edges inclusive.
BOX = dict(lon_min=113.40, lon_max=113.60, lat_min=34.70, lat_max=34.85)
# Depot: centre of the geofence and distance reference, degrees; radius in metres.
DEPOT_LON, DEPOT_LAT = 113.55, 34.80
RADIUS_M = 3000.0
# Catch-all plan of yard moves, looked up by the plan query.
YARD_PLAN = "PL00000000"
# Plan and time range of the keyed store scan.
SCAN_PLAN = "PL00000001"
SCAN_START, SCAN_END = "2026-03-01 00:00:00", "2026-03-31 23:59:59"
# Moment for which the trucks near the depot are listed.
DISPATCH_TIME = "2026-03-16 12:00:00"
# Ranking size of the dwell and word reports.
TOP_K = 10
TOP_WORDS = 20
# Rows shown by the preview.
PREVIEW_ROWS = 5
