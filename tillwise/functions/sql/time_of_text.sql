-- The instant that the column "text" stands for, or null. Text without a zone is UTC.
CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    THEN TRY_CAST(if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), text, text || 'Z') AS TIMESTAMPTZ) END
