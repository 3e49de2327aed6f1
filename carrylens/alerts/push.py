"""Pushover client for sending push notifications to the operator's phone."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlencode
from urllib.request import urlopen

# The public Pushover API endpoint and the environment variables that hold its credentials.
MESSAGES_URL = "https://api.pushover.net/1/messages.json"
USER_KEY_ENV_VAR = "PUSHOVER_USER_KEY"
APP_TOKEN_ENV_VAR = "PUSHOVER_APP_TOKEN"


@dataclass(frozen=True)
class PhonePush:
    """Pushover sender for ``deliver_alerts``. A call raises if the message is not accepted."""

    user_key: str = field(repr=False)
    app_token: str = field(repr=False)
    timeout_s: float = 5.0

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "PhonePush | None":
        """Create a sender from environment credentials, or return None if either is missing."""
        credentials = [
            environment.get(name) for name in (USER_KEY_ENV_VAR, APP_TOKEN_ENV_VAR)
        ]
        return cls(*credentials) if all(credentials) else None

    def __call__(self, title: str, message: str, priority: int) -> None:
        form = {
            "user": self.user_key,
            "token": self.app_token,
            "title": title,
            "message": message,
            "priority": priority,
        }
        urlopen(MESSAGES_URL, urlencode(form).encode(), self.timeout_s).close()
