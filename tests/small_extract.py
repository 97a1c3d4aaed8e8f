"""A synthetic extract of six flights, small enough to score by hand.

Covers a duplicate record locator (flight 1), a duplicate bag tag (2), overbooking (3), a null
destination, no seats and an invalid timestamp (4), an invalid number and no bookings (5), and a
day with a single flight.
"""

from rampwise.schema import FLIGHT_KEY

KEY_HEADER = ",".join(FLIGHT_KEY)
TIMES_HEADER = "scheduled_departure_datetime_local,actual_departure_datetime_local"

EXPECTED_SCORES = [0.76, 0.555, 0.545, 0.37, 0.47, 0.0]
EXPECTED_RANKS = [1, 2, 3, 5, 4, 1]
EXPECTED_CLASSES = ["Difficult", "Difficult", "Medium", "Easy", "Easy", "Difficult"]
