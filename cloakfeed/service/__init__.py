"""Client API for calling an external service from Spark tasks."""

from cloakfeed.service.client import DEFAULT_URL, Client
from cloakfeed.service.lookups import LookupFailed
from cloakfeed.service.protocol import BlockingService, Limits, Reply, Request, Service
from cloakfeed.service.retry import RetryPolicy
from cloakfeed.service.stand_in import GatewayStandIn, RecordedStandIn, TokenStandIn

__all__ = [
    "DEFAULT_URL",
    "BlockingService",
    "Client",
    "GatewayStandIn",
    "Limits",
    "LookupFailed",
    "RecordedStandIn",
    "Reply",
    "Request",
    "RetryPolicy",
    "Service",
    "TokenStandIn",
]
