"""DuckDB reference queries for :mod:`outfall.plans.audit`."""

# Extract the string or number at a JSON path. Returns null if the value is missing or has another type.
_JSON_TEXT = "(CASE json_type({0}, '$.{1}') WHEN 'VARCHAR' THEN json_extract_string({0}, '$.{1}') END)".format
_JSON_NUMBER = """(CASE WHEN json_type({0}, '$.{1}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN ({0} ->> '$.{1}')::DOUBLE END)""".format

# Check that a JSON path in doc holds an array whose elements all satisfy a predicate.
_JSON_FORALL = """(json_type(doc, '$.{0}') = 'ARRAY' AND
             len(list_filter(json_extract(doc, '$.{0}[*]'), lambda entry: ({1}) IS NOT TRUE)) = 0)""".format

PARSED_CHANGES = "SELECT DISTINCT *, CASE WHEN json_valid(after) THEN after END AS doc FROM resource_changes"

# Select the in-scope changes of a resource type, using the given attribute to determine scope.
_IN_SCOPE_CHANGES = f"""(
    SELECT * FROM ({PARSED_CHANGES}) WHERE type = '{{0}}' AND list_has_any(actions, ['create', 'update'])
                                       AND contains({_JSON_TEXT("doc", "{1}")}, 'netspend'))""".format

# Unnest a map of rule names to results into one row per checked change and rule.
_VERDICTS = """
SELECT plan_id, address, rule.key AS rule_name, coalesce(rule.value, false) AS passed
FROM (SELECT plan_id, address, unnest(map_entries(MAP {{{1}}})) AS rule FROM {0} checked)""".format

_HAS_COMPANION = f"""EXISTS (
    FROM ({PARSED_CHANGES}) companion WHERE companion.plan_id = checked.plan_id AND companion.type = '{{0}}'
     AND {_JSON_TEXT("companion.doc", "bucket")} = checked.address AND {{1}})""".format

_IS_VERSIONED = (
    f"{_JSON_TEXT('companion.doc', 'versioning_configuration[0].status')} = 'Enabled'"
)

_BLOCKS_ALL_PUBLIC_ACCESS = """json_extract(companion.doc, ['$.block_public_acls', '$.block_public_policy',
    '$.ignore_public_acls', '$.restrict_public_buckets'])::VARCHAR[] = ['true', 'true', 'true', 'true']"""

AUDIT_BUCKETS = _VERDICTS(
    _IN_SCOPE_CHANGES("aws_s3_bucket", "bucket"),
    f"""
    'bucket_acl_private': {_JSON_TEXT("doc", "acl")} = 'private',
    'bucket_encrypted': {_HAS_COMPANION("aws_s3_bucket_server_side_encryption_configuration", "true")},
    'bucket_versioned': {_HAS_COMPANION("aws_s3_bucket_versioning", _IS_VERSIONED)},
    'bucket_public_access_blocked': {_HAS_COMPANION("aws_s3_bucket_public_access_block", _BLOCKS_ALL_PUBLIC_ACCESS)}
    """,
)

# Extend checked changes with the statements parsed from the policy document in the given attribute.
_WITH_STATEMENTS = f"""(
    SELECT *, {_JSON_TEXT("doc", "{1}")} AS text, CASE WHEN json_valid(text) THEN text END AS document,
           CASE json_type(document, '$.Statement') WHEN 'ARRAY' THEN json_extract(document, '$.Statement[*]')
                WHEN 'OBJECT' THEN [json_extract(document, '$.Statement')] END AS statements
    FROM {{0}})""".format

_ALLOWS_ANY_ACTION = (
    f"{_JSON_TEXT('s', 'Effect')} = 'Allow' AND {_JSON_TEXT('s', 'Action')} = '*'"
)

AUDIT_ROLES = " UNION ALL ".join(
    [
        _VERDICTS(
            _WITH_STATEMENTS(
                _IN_SCOPE_CHANGES("aws_iam_role", "name"), "assume_role_policy"
            ),
            f"""
            'role_no_any_principal': len(list_filter(statements, lambda s:
                {_JSON_TEXT("s", "Action")} = 'sts:AssumeRole' AND {_JSON_TEXT("s", "Principal.AWS")} = '*')) = 0
            """,
        ),
        _VERDICTS(
            _WITH_STATEMENTS(
                _IN_SCOPE_CHANGES("aws_iam_role_policy", "name"), "policy"
            ),
            f"""
            'policy_no_full_wildcard':
                len(list_filter(statements, lambda s: {_ALLOWS_ANY_ACTION} AND {_JSON_TEXT("s", "Resource")} = '*')) = 0,
            'policy_no_wildcard_action':
                len(list_filter(statements, lambda s: {_ALLOWS_ANY_ACTION})) = 0 OR statements IS NOT NULL AND
                regexp_matches({_JSON_TEXT("doc", "role_arn")},
                               'service-role/(AWSGlueServiceRole|AmazonSageMakerFullAccess)')
            """,
        ),
    ]
)

AUDIT_FUNCTIONS = _VERDICTS(
    _IN_SCOPE_CHANGES("aws_lambda_function", "function_name"),
    f"""
    'function_runtime': {_JSON_TEXT("doc", "runtime")} = 'python3.9',
    'function_memory': {_JSON_NUMBER("doc", "memory_size")} <= 1024,
    'function_timeout': {_JSON_NUMBER("doc", "timeout")} <= 600,
    'function_code_location': {_JSON_TEXT("doc", "s3_bucket")} <> '' AND {_JSON_TEXT("doc", "s3_key")} <> '',
    'function_dead_letter': {_JSON_TEXT("doc", "dead_letter_config[0].target_arn")} <> ''
    """,
)

_IS_APPROVED_INSTANCE = f"{_JSON_TEXT('entry', 'instance_type')} IN ('ml.t2.medium', 'ml.t2.large', 'ml.m5.large')"
_HAS_VOLUME_KEY = f"{_JSON_TEXT('entry', 'volume_kms_key_id')} <> ''"
_IS_HTTPS = f"{_JSON_TEXT('entry', 'viewer_protocol_policy')} IN ('https-only', 'redirect-to-https')"

AUDIT_ENDPOINTS_AND_CDN = " UNION ALL ".join(
    [
        _VERDICTS(
            _IN_SCOPE_CHANGES("aws_sagemaker_endpoint_configuration", "name_prefix"),
            f"""
            'endpoint_instance_type': {_JSON_FORALL("production_variants", _IS_APPROVED_INSTANCE)},
            'endpoint_volume_key': {_JSON_FORALL("production_variants", _HAS_VOLUME_KEY)}
            """,
        ),
        _VERDICTS(
            _IN_SCOPE_CHANGES("aws_cloudfront_distribution", "comment"),
            f"""
            'cdn_https_only': {_JSON_FORALL("default_cache_behavior", _IS_HTTPS)} AND (
                coalesce(json_type(doc, '$.ordered_cache_behavior'), 'NULL') = 'NULL'
                OR {_JSON_FORALL("ordered_cache_behavior", _IS_HTTPS)})
            """,
        ),
    ]
)

AUDIT_JOBS_AND_TOPICS = " UNION ALL ".join(
    [
        _VERDICTS(
            _IN_SCOPE_CHANGES("aws_glue_job", "name"),
            f"""
            'job_worker_type': {_JSON_TEXT("doc", "worker_type")} IN ('Standard', 'G.1X', 'G.2X'),
            'job_security_configuration': {_JSON_TEXT("doc", "security_configuration")} <> ''
            """,
        ),
        _VERDICTS(
            _IN_SCOPE_CHANGES("aws_sns_topic", "name"),
            f"'topic_encrypted': {_JSON_TEXT('doc', 'kms_master_key_id')} <> ''",
        ),
    ]
)

MISSING_BUCKET_COMPANIONS = f"""
SELECT plan_id, address, CASE rule_name
    WHEN 'bucket_encrypted' THEN 'aws_s3_bucket_server_side_encryption_configuration'
    WHEN 'bucket_versioned' THEN 'aws_s3_bucket_versioning'
    ELSE 'aws_s3_bucket_public_access_block' END AS companion_type
FROM ({AUDIT_BUCKETS}) WHERE NOT passed AND rule_name <> 'bucket_acl_private'
"""

ALL_VERDICTS = " UNION ALL ".join(
    [
        AUDIT_BUCKETS,
        AUDIT_ROLES,
        AUDIT_FUNCTIONS,
        AUDIT_ENDPOINTS_AND_CDN,
        AUDIT_JOBS_AND_TOPICS,
    ]
)

POLICY_GATE = f"""
SELECT plan_id, count(DISTINCT address) AS resources_checked, count(rule_name) AS check_count,
       count(*) FILTER (NOT v.passed) AS violation_count,
       coalesce(string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) FILTER (NOT v.passed), '') AS failed_rules,
       violation_count = 0 AS passed
FROM (SELECT DISTINCT plan_id FROM resource_changes) LEFT JOIN ({ALL_VERDICTS}) v USING (plan_id) GROUP BY plan_id
"""

POLICY_PASS_RATES = f"""
SELECT account_id, rule_name, count(*) AS check_count, count(*) FILTER (passed) AS pass_count,
       pass_count / check_count AS pass_rate, count(DISTINCT plan_id) FILTER (NOT passed) AS failing_plans
FROM ({ALL_VERDICTS}) JOIN (SELECT DISTINCT plan_id, address, account_id FROM resource_changes) USING (plan_id, address)
GROUP BY account_id, rule_name
"""
