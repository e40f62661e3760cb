"""Hospital stays (chains of visits) and the evidence that they involved intensive care."""
