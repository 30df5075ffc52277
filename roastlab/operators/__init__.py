"""The models: staging, intermediate order transforms, marts, funnels,
reports, roll-ups, derived tables, audits and data checks. Each is a pure
function from DataFrames to a DataFrame."""
