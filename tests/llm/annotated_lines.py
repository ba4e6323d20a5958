"""Handwritten lines of prose, code and configuration, with PII spans marked by ⟦ and ⟧.

All names, numbers, addresses and credentials are synthetic. `DEV_LINES` informed the generators and
the training passages. `HELD_OUT_LINES` did not; it is for evaluation only and must not be used for tuning.
"""

DEV_LINES = """
Questions? ⟦(415) 555-0132⟧.
My number is ⟦415 555 0132⟧
DATABASE_URL=postgres://app:⟦Tr0ub4dor⟧@localhost:5432/shop
Date of birth: ⟦12 April 1985⟧
⟦MIIEvQIBADANBgkqhkiGwBAQEFAASCBKcwggSjAgEAAoIBAQCxVzLmTrHdPqYwEu⟧
ranked = sorted(xs, key=lambda x: x)
The key: patience.
The 2019 Supreme Court ruling settled the matter.
Text me (⟦212-555-0187⟧) when you land!
He was born on ⟦March 3, 1971⟧, in a small harbour town.
Send the parcel to ⟦48 Larkspur Lane⟧, please.
They moved to ⟦2014 Maple Street⟧ last spring.
Her social security number, ⟦512-44-9087⟧, was on the form.
  password: ⟦sunflower⟧
"api_key": "⟦f3a9c1d07be24c55a81d6e90⟧",
export AWS_SECRET_ACCESS_KEY=⟦kPq8ZxTw/3mNvBcY7rLdHs1aEuJf+GoXiW92tQzV⟧
Pay into ⟦GB82 WEST 1234 5698 7654 32⟧ by Friday.
The museum opened on 12 April 1985.
The secret: butter, and plenty of it.
password = getpass.getpass()
token = os.environ["GITHUB_TOKEN"]
password: ${DB_PASSWORD}
items.sort(key=itemgetter(1))
class AbstractSingletonProxyFactoryBeanDefinitionReader extends Base
The population rose to 331 449 281 in that census.
created_at: 1699999999
See src/main/java/org/example/util/StringHelpers.java for details.
Your order 415-555-0132 has shipped.
The 2004 Summer Olympics were held in Athens.
https://example.org:8080/docs/index.html
""".strip().splitlines()

HELD_OUT_LINES = """
If the gate is locked, ring the caretaker on ⟦(206) 555-0148⟧.
Lost dog! Reward offered. ⟦617-555-0193⟧
You can get me at ⟦303.555.0171⟧ after six.
Mobile: ⟦07700 900461⟧
her cell is ⟦9175550116⟧ but she never picks up
Write to ⟦m.okafor@example.net⟧ with your availability.
drop me a line: ⟦tess(at)example(dot)org⟧
Patient DOB ⟦07/23/1964⟧, admitted overnight.
I was born ⟦5 November 1990⟧ and grew up by the sea.
"birthday": "⟦1988-02-17⟧"
Grandmother still lives at ⟦1207 Old Mill Road⟧.
The flat at ⟦9 Juniper Court⟧ has been empty for a year.
SSN ⟦287-65-4410⟧ does not match our records.
Passport no. ⟦X4839201⟧ expires in June.
Charge it to ⟦5555 5555 5555 4444⟧, expiry 09/29.
IBAN: ⟦DE89370400440532013000⟧
Failed login from ⟦203.0.113.58⟧ at midnight.
inet6 ⟦2001:db8:85a3::8a2e:370:7334⟧ prefixlen 64
redis://default:⟦plum-otter-42⟧@cache:6379/0
conn = connect(user="report", password="⟦Wint3r!sComing⟧")
smtp_passwd = ⟦hollyhock77⟧
Authorization: Bearer ⟦d41c7e0a9b3f48e2a6c5017fb29d83e4⟧
client_secret: '⟦Zk3vQ8wLm2XpR7tYb5NcH9sD⟧'
The wifi password is ⟦bluegiraffe19⟧.
curl -u admin:⟦s3cr3tpass⟧ localhost
The treaty was signed on 28 June 1919.
Meeting moved to 03/14/2025 at 10:30:00.
Last modified: 2023-11-05
A 1998 High Court decision overturned it.
We counted 300 Canada Geese on the lake.
Turn left after 200 metres and follow the road.
ISBN 978-1-4028-9462-6, 412 pages.
Invoice 2024001873 is overdue.
The distance is about 149 597 870 km.
Revenue grew from 1,204,311 to 1,980,452.
Lines 120-1450 were rewritten.
The key to good bread: time.
Secret ingredient: cardamom.
max(scores, key=scores.get)
self.token = tokenizer.next_token()
if password == confirmation:
def login(user, password=default_password):
PRIMARY KEY (customer_id, order_date)
key: metadata.labels
secret_name: database-credentials
api_key = "<your-key-here>"
timeout_ms=30000000
sha256: 9c56cc51b374c3ba189210d5b6d4bf57790d351c96c47c02190ecf1e430635ab
request id 3f2b8c1e-77aa-4d09-b1c4-5e6f0a9d2c38 failed
import org.example.shop.internationalization.MessageBundle
image: registry.example.com/team/service:1.14.2
Donaudampfschifffahrtsgesellschaftskapitaen is a long word.
background-color: #1a2b3c;
Forgot your password? Choose another.
x = 0.4155550132 * radius
""".strip().splitlines()
