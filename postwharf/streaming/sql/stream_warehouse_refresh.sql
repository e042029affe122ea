-- However the records are batched, the fact equals a rebuilt one.
{{hourly_fact_build}}
