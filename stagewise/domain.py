"""Domain constants for the order fulfillment process."""

# The standard order stages, in sequence, and the two exception stages that can interrupt them.
ROUTE = (
    "Received",
    "Confirmed",
    "Processing",
    "Picking",
    "Packed",
    "Shipped",
    "Delivered",
)
RECEIVED, CONFIRMED, PROCESSING, PICKING, PACKED, SHIPPED, DELIVERED = ROUTE
BACKORDERED = "Backordered"
CANCELLED = "Cancelled"

WORKING_STAGES = ROUTE[:-1]
OPEN_STAGES = (*WORKING_STAGES, BACKORDERED)
FINAL_STAGES = (DELIVERED, CANCELLED)
KNOWN_STAGES = (*ROUTE, BACKORDERED, CANCELLED)

# Canonical values of the order dimensions, in filter display order.
REGIONS = ("Northeast", "Southeast", "Midwest", "Southwest", "West")
PRIORITIES = ("Critical", "Expedited", "Standard")
TEAMS = ("Team A", "Team B", "Team C", "Team D")
CATEGORIES = ("Electronics", "Apparel", "Industrial", "Food & Bev", "Home Goods")
CRITICAL, EXPEDITED, STANDARD = PRIORITIES

# The shipping SLA limit in hours for each priority, and the two SLA verdicts.
SLA_HOURS = {CRITICAL: 24, EXPEDITED: 48, STANDARD: 72}
ON_TIME = "On-Time"
BREACHED = "Breached"
