"""Job telemetry constants and default operating limits."""

# Steps that run in a container, in execution order.
JOB_TYPES = ("copy", "plugin", "upload", "delete")
CLEANUP = "cleanup"
COMPLETED = "completed"
WORKFLOW_STEPS = (*JOB_TYPES, CLEANUP, COMPLETED)

# Step statuses as they appear in events.
NOT_STARTED = "notStarted"
STARTED = "started"
SUCCEEDED = "finishedSuccessfully"
ERRORED = "finishedWithError"
UNDEFINED = "undefined"
TERMINAL_STATUSES = (SUCCEEDED, ERRORED, UNDEFINED)
FAILURE_STATUSES = (ERRORED, UNDEFINED)
CONFIRMED_PREFIX = "confirmed_"
STATUSES = (
    NOT_STARTED,
    STARTED,
    *TERMINAL_STATUSES,
    *(CONFIRMED_PREFIX + status for status in TERMINAL_STATUSES),
)

# Statuses that apply only at the workflow level.
RUNNING = "running"
FAILED = "failed"
NOT_FOUND = "not_found"

# The three event streams.
STATUS = "status"
LOGS = "logs"
WORKFLOW = "workflow"
EVENT_TYPES = (STATUS, LOGS, WORKFLOW)
# The streams whose consumers acknowledge entries.
ACKED_EVENT_TYPES = (STATUS, LOGS)

# Compute environments, each mapped to the runtime whose feed format it produces.
DOCKER = "docker"
KUBERNETES = "kubernetes"
ENVIRONMENTS = {
    "docker": DOCKER,
    "podman": DOCKER,
    "kubernetes": KUBERNETES,
    "openshift": KUBERNETES,
}

# Default operating limits.
NUM_SHARDS = 8
SHARD_CAPS = {STATUS: 1_000_000, LOGS: 5_000_000, WORKFLOW: 100_000}
DEAD_LETTER_CAP = 100_000
MIN_IDLE_MS = 30_000
MAX_DELIVERIES = 5
MARKER_TTL_SECONDS = 3600
QUIET_PERIOD_SECONDS = 10
CLEANUP_TIMEOUT_SECONDS = 30
LOG_RETENTION_DAYS = 90


def runtime_of(environment: str) -> str:
    """The runtime behind a compute environment. Unknown environments are refused."""
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"unknown compute environment {environment!r}; use one of {', '.join(ENVIRONMENTS)}"
        )
    return ENVIRONMENTS[environment]
