"""Text and markup templates for issues and reports.

Trackers match issues by hash and title, and teams filter on the remaining text, so these strings must not change,
including their typos and irregular spacing. `${name}` is a placeholder; in a tuple of sections, a section is omitted
if its placeholder has no value.
"""

# Hash input and title templates for each kind of finding.
HASH_INPUT_TEMPLATES = {
    "error": "${simulation}_${url}_${printed_messages}_${request_name}",
    "degradation": "${simulation} performance degradation",
    "thresholds": "${simulation} missed thresholds",
}
SHORT_TITLES = {
    "error": 'Functional error in test: ${simulation}. Request "${request_name}".',
    "degradation": "Performance degradation in test: ${simulation}",
    "thresholds": "Missed thresholds in test: ${simulation}",
}
ERROR_TITLE = 'Functional error in test: ${simulation}. Request "${request_name}" failed with error message: ${start}'

_PANEL_STYLE = (
    "|borderStyle=solid|borderColor=#ccc|titleBGColor=#23b7c9|bgColor=#d7f0f3} \n"
)
_HTML_HASH = "<br><strong>Issue hash: </strong>${issue_hash}"

# Description templates for functional errors.
ERROR_WIKI = (
    "{panel:title=${short_title}Enviroment: ${env}, type: ${test_type}." + _PANEL_STYLE,
    "h3. Request description\n",
    "*Request name*: ${request_name}\n",
    "*HTTP Method*: ${method}\n",
    "*Request URL*: ${url}\n",
    "*Request params*: ${params}\n",
    "*Request headers*: {code}${headers}\n{code}\n",
    "---- \n h3. Error description\n",
    "*Error count*: ${error_count};\n",
    "*Response code*: ${response_code};\n",
    "*Error message*: {color:red}${printed_messages}{color}\n",
    "---- \n ${body}",
    "{panel}",
)
WIKI_BODY = "h3. Response body {code:html}${printed_bodies}{code}"
WIKI_BODY_ATTACHED = "See response body attached.\n"
ERROR_HTML = (
    "<h3>Request description</h3>",
    "<strong>Request name</strong>: ${request_name}<br>",
    "<strong>HTTP Method</strong>: ${method}<br>",
    "<strong>Request URL</strong>: ${url}<br>",
    "<strong>Request params</strong>: ${params}<br>",
    "<strong>Request headers</strong>: <br>${headers}<br>",
    "<h3>Error description</h3>",
    "<strong>Error count</strong>: ${error_count};<br>",
    "<strong>Response code</strong>: ${response_code};<br>",
    "<strong>Error message</strong>: ${printed_messages}<br>",
    "<h3>Response body</h3><code>${body}</code>",
    _HTML_HASH,
)
ERROR_PLAIN = (
    "${short_title}\n",
    "Request name: ${request_name}\n",
    "HTTP Method: ${method}\n",
    "Request URL: ${url}\n",
    "Request params: ${params}\n",
    "Request headers: ${headers}\n\n",
    "----\nError description\n",
    "Error count: ${error_count};\n",
    "Response code: ${response_code};\n",
    "Error message: ${printed_messages}\n",
    "----\nResponse body ${printed_bodies}",
)

# Description templates for degradations and missed thresholds: a rate, then one line per finding under headings.
RATES = {
    "degradation": "Test performance degradation is ${rate}% compared to the baseline.",
    "thresholds": "Percentage of requests exceeding the threshold was ${rate}%.",
}
HEADINGS = {
    "degradation": "The following requests are slower than baseline:",
    "thresholds": "The following ${color} thresholds were exceeded:",
}
DEGRADATION_LINE = (
    '"${request_name}" reached ${metric} ms by ${figure}. Baseline ${baseline} ms.'
)
THRESHOLD_LINE = '"${request_name}" ${target} ${unit} with value ${metric} ${unit} exceeded threshold of ${value} ${unit}'
ISSUE_UNITS = {"throughput": "RPS", "response_time": "ms"}
_LIST_PANEL = _PANEL_STYLE + "{color:red}${rate}{color} \n${lines}{panel}"
LIST_WIKI = "{panel:title=${title}" + _LIST_PANEL
LIST_HTML = {
    "degradation": "${rate}<br>${lines}" + _HTML_HASH,
    "thresholds": "${rate} <br>${lines}" + _HTML_HASH,
}
HEADING_WIKI = "h3. ${heading}\n"
HEADING_HTML = {
    "degradation": "<h3>${heading}</h3>",
    "thresholds": "<h2>${heading}</h2>",
}

# Quality gate checks: names, (passed, failed) messages and issue templates.
GATE_CHECKS = {"error": "Error rate", "degradation": "Baseline", "thresholds": "SLA"}
GATE_MESSAGES = {
    "error": (
        "Value: ${rate} %. Threshold value: ${limit} %",
        "error_rate for all exceeded threshold of ${limit} %. Test result - ${rate} %",
    ),
    **{kind: (message, message) for kind, message in RATES.items()},
}
GATE_DEGRADATION_LINE = '"${request_name}" ${target} reached ${metric}  ms by ${figure}. Baseline ${baseline}  ms.'
GATE_WIKI = (
    "{panel:title=${title}."
    + " " * 17
    + "Enviroment: ${env}, type: ${test_type}."
    + _LIST_PANEL
)
GATE_HTML = "<strong>${rate}</strong><br>${lines}" + _HTML_HASH

# JUnit suites and test cases.
FILE_SUITES = ("Functional errors ", "Thresholds ")
GATE_SUITES = ("Quality gate ", "Additional info ")
LABEL_CASE = {
    "passed": "PASSED: ${ok}",
    "mixed": "PASSED: ${ok}. FAILED: ${ko}",
    "stderr": "FAILED: ${ko}",
    "failure": "Request failed ${ko} times",
}
THRESHOLD_CASE = {
    "name": "Threshold for ${scope}, target - ${target}",
    "stdout": "Value: ${measured} ${unit}. Threshold value: ${limit} ${unit}",
    "failure": "${target} for ${scope} exceeded ${kind} of ${limit} ${unit}. Test result - ${measured} ${unit}",
}

# Test portal launches. Each section is (name, description if passed, description if failed).
LAUNCH_NAME = "${launch}: performance testing results"
LAUNCH_DESCRIPTION = "Test name - ${simulation}"
LAUNCH_SECTIONS = {
    "error": (
        "Functional errors",
        "This simulation has no functional errors",
        "This simulation has failed requests",
    ),
    "degradation": (
        "Compare to baseline",
        "Performance degradation rate less than ${limit}",
        'Test "${simulation}" failed with performance degradation rate ${rate}',
    ),
    "thresholds": (
        "Compare with thresholds",
        "Missed thresholds rate less than ${limit}",
        'Test "${simulation}" failed with missed thresholds rate ${rate}',
    ),
}
ERROR_STEP = "${request_name} ${method} ${response_code}"
ERROR_STEP_DESCRIPTION = "This request was failed ${error_count} times"
THRESHOLD_STEP = '${color} threshold for  "${request_name}"'
