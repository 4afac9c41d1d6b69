"""Default evaluation point of the registered jobs.

The landed billing tables cover January and February 2025; jobs evaluate at
the end of that span unless the caller passes another ``as_of``.
"""

from datetime import datetime, timezone

AS_OF = datetime(2025, 3, 1, 0, 0, tzinfo=timezone.utc)
ZONE = "Asia/Yekaterinburg"
