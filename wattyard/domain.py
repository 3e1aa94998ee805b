"""Charging network domain constants shared by all jobs."""

from datetime import timedelta

RESERVED = "reserved"
CHARGING = "charging"
AWAITING_PAYMENT = "awaiting_payment"
COMPLETED = "completed"
CANCELLED = "cancelled"

ORDER_STATUSES = (RESERVED, CHARGING, AWAITING_PAYMENT, COMPLETED, CANCELLED)
# An active order has an exclusive hold on its pile and its user.
ACTIVE_STATUSES = (RESERVED, CHARGING, AWAITING_PAYMENT)
# A session is an order that has started charging.
SESSION_STATUSES = (CHARGING, AWAITING_PAYMENT, COMPLETED)
# A session is finished once charging has stopped, whether or not it has been paid.
FINISHED_STATUSES = (AWAITING_PAYMENT, COMPLETED)

PILE_STATUSES = ("idle", "charging", "fault", "offline")

# Fallback dashboard label for stations without a city or district.
UNKNOWN_AREA = "未知区域"

# Local time is UTC+8, with no daylight saving time.
LOCAL_OFFSET = timedelta(hours=8)

# A reservation expires unless charging starts within this interval.
RESERVATION_TIMEOUT = timedelta(minutes=15)
